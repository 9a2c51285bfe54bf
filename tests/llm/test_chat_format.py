import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatlens.llm import chat_format as chat

# Texts made up to forge marks.
PARTS = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "\n", "%0A",
                                  "%", "é", "user"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PARTS), PARTS), max_size=5))
def test_formatted_turns_read_back_the_same(turns):
    formatted, mask = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert formatted.count(chat.TURN_START) == formatted.count(chat.TURN_END) == len(turns)
    assert [chat.unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


LAYOUTS = {
    "conv_id long, turn int, role string, text string, text2 string":
        [(1, 1, "assistant", "yes", ""), (1, 0, "user", "ok?", None)],
    "conv_id long, messages array<struct<role:string,content:string>>, extra string":
        [(1, [("user", "ok?"), ("assistant", "yes")], "x")],
    "conv_id long, conversations array<struct<from:string,value:string>>": [(1, [("human", "ok?"), ("gpt", "yes")])],
    "conv_id long, prompt string, completion string": [(1, "ok?", "yes")],
    "conv_id long, instruction string, input string, output string": [(1, "ok?", None, "yes")],
}


@pytest.mark.parametrize("schema", LAYOUTS)
def test_every_layout_gives_the_same_text(spark, schema):
    row, = chat.format_conversations(spark.createDataFrame(LAYOUTS[schema], schema)).collect()
    assert chat.read_turns(row.formatted) == [("user", "ok?"), ("assistant", "yes")]


def test_nulls_ties_and_unknown_layouts(spark):
    rows = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")],
                                 "conv_id long, turn int, role string, text string")
    row, = chat.format_conversations(rows).collect()
    assert chat.read_turns(row.formatted) == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    with pytest.raises(ValueError, match="no layout"):
        chat.format_conversations(spark.createDataFrame([(1, "x")], "conv_id long, body string"))
