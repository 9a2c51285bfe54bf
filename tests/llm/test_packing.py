import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatlens.llm.packing import SEQUENCE_TOKENS, Packing, WordEncoder, pack_documents

PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PLAIN.encode_special_tokens = True
with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
    ENCODER = WordEncoder(ranks.read())


@given(st.text(st.sampled_from("ab \n\t'sé1. <|>"), max_size=30))
def test_words_encode_like_the_whole_text(text):
    ids = np.frombuffer(ENCODER.encode(text), "<u4").tolist()
    assert ids == PLAIN.encode(text, add_special_tokens=False).ids


@given(st.integers(3, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))))
def test_places_hold_all_pieces_without_gaps(case):
    capacity, lengths = case
    counts = np.bincount(lengths, minlength=capacity + 1)
    packing = Packing(counts, capacity)
    sequences, ranks = {}, np.zeros(capacity + 1, int)
    for length, first, count, sequence, offset in sorted(packing.places):
        assert first == ranks[length]
        ranks[length] += count
        for k in range(count):
            sequences.setdefault(sequence + k, []).append((offset, length))
    assert ranks.tolist() == counts.tolist()
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == packing.sequences


def test_dominating_pairs_are_fixed():
    # 7 and 3 fill a sequence, and so do 6 and 4.
    assert Packing(np.bincount([7, 3, 6, 4], minlength=11), 10).fixed == 2


def test_pieces_rebuild_their_documents(spark):
    texts = {1: "a b c", 2: None, 3: "", 4: "word " * 7000, 5: "</s> <|endoftext|>", 6: "a b c"}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, piece int")
    rows, places = pack_documents(docs).collect(), {}
    for doc, text in texts.items():
        ids = np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == SEQUENCE_TOKENS for r in pieces[1:])
        at = 0
        for r in pieces:
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for pieces in places.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0
        assert sum(pieces[-1]) <= SEQUENCE_TOKENS
