import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from chatlens.llm import words

TEXTS = st.lists(st.one_of(st.none(), st.text("aAbéÉ \t\n.1", max_size=40)), max_size=8)


def plain_sets(text, size=5):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


@given(TEXTS)
def test_shingle_sets_are_those_of_a_plain_count(texts):
    sets = list(words.shingle_sets(pa.array(texts, pa.string())))
    assert len(sets) == len(texts)
    plain = [plain_sets(t) for t in texts]
    for k in range(len(texts)):
        assert len(sets[k]) == len(plain[k])
        for j in range(k):
            assert len(np.intersect1d(sets[j], sets[k])) == len(plain[j] & plain[k])


def test_long_texts_are_blocks_of_their_own():
    texts = pa.array(["a b", "x " * words.BLOCK_BYTES, None, "c"])
    blocks = [(row, len(offsets) - 1) for row, _, offsets in words.text_blocks(texts)]
    assert blocks == [(0, 1), (1, 1), (2, 2)]
