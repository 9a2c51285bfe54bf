import re
import time

import pytest

from chatlens.llm.secrets import KINDS, SCOPE, find_secrets, redact_secrets, strong_spans, weak_spans

# Credentials made up for these tests.
ACCESS = "AKIA" + "Q7" * 8
WEAK = "uY7kPz03mQx9Lw2RtB5nCd8EfG"
FAR = "." * (SCOPE + 60)


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_secrets(docs, "doc_id").collect()
    return {r.doc_id: [(KINDS[s.kind], (texts[r.doc_id] or "")[s.start:s.stop]) for s in r.found] for r in rows}


def test_strong_forms_count_alone_and_weak_ones_in_company(spark):
    texts = [None, "", "é PassWord = 'abcdefgh' token:short", f"{ACCESS} AKIA1234", "0" * 31 + " " + "ab" * 20,
             f"see {WEAK}", f"id {ACCESS} key {WEAK}", f"id {ACCESS}{FAR} {WEAK}",
             f"{ACCESS} https://db.example.org/x", f"{ACCESS} {WEAK} https://db.example.org/x"]
    assert found(spark, texts) == {
        0: [], 1: [], 2: [("assign", "PassWord = 'abcdefgh")], 3: [("access", ACCESS)], 4: [("hex", "ab" * 20)],
        5: [], 6: [("access", ACCESS), ("secret", WEAK)], 7: [("access", ACCESS)], 8: [("access", ACCESS)],
        9: [("access", ACCESS), ("secret", WEAK), ("endpoint", "https://db.example.org/x")]}


def test_redaction_leaves_no_finding_and_other_rows_alone(spark):
    rows = [(1, f"a secret={'f' * 40} b", "x", 99), (2, "clean é", None, 7), (3, None, "y", None),
            (4, f"{ACCESS} {WEAK}", "z", 1), (4, f"{ACCESS} {WEAK}", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, n_chars int")
    got = sorted(redact_secrets(docs).collect())
    assert got[0] == (1, "a [assign] b", "x", 12)
    assert got[1:3] == [rows[1], rows[2]]
    assert got[3] == got[4] and re.fullmatch(r"\[access\] \[secret\]", got[3].text)
    assert redact_secrets(docs).schema == docs.schema


@pytest.mark.parametrize("run", ["\u5b57", "a+", "aB3", "aB3=", "AKIA", "secret", "a://", f"{ACCESS} {WEAK} "])
def test_a_million_characters_take_seconds(run):
    text = f"{ACCESS} " + run * (1_000_000 // len(run))
    start = time.process_time()
    strong = strong_spans(text)
    weak_spans(text, strong)
    assert time.process_time() - start < 10


def test_weak_parts_never_overlap_strong_ones():
    text = f"{ACCESS} token={WEAK} {WEAK} x://{'ab' * 20} x://y"
    strong = strong_spans(text)
    assert [text[s:e] for s, _, e in weak_spans(text, strong)] == [WEAK, "x://y"]
