import pytest

from marquee.llm import chat
from tests.llm import brute

# Made up for the test: texts that imitate control strings and their escapes.
TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nno", "&lt;|", "&amp;&newline;",
         "", None, "plain\n\ntext", "<", "|>", "<|", "é🙂 & more", "&lsqb;INST]", "<s>"]


def test_conversations_come_back(spark):
    rows = [(n % 5, n, ("user", "assistant", "system", "a\nb", "<|x")[n % 3 if n < 30 else n % 5], t)
            for n, t in enumerate(TEXTS * 4)]
    rows += [(9, 1, "assistant", "one"), (9, 1, "assistant", "one"), (None, None, "user", "x")]
    turns = spark.createDataFrame([(*r, "z") for r in rows[::-1]],
                                  "conv_id bigint, turn bigint, role string, text string, lines string")
    told = {}
    for conv, _, role, text in rows:
        told.setdefault(conv, []).append((role, text))
    got = chat.conversation_digests(chat.canonical_turns(turns)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == {
        c: brute.conversation(t) for c, t in told.items()}
    assert chat.conversation_digests(turns.limit(0).drop("lines")).count() == 0


@pytest.mark.parametrize(("fields", "record"), [
    ("messages array<struct<content: string, role: string>>", ([("a", "user"), ("b", "assistant")],)),
    ("conversations array<struct<`from`: string, value: string>>", ([("human", "a"), ("gpt", "b")],)),
    ("instruction string, input string, output string", ("a", "", "b")),
    ("response string, prompt string", ("b", "a")),
])
def test_layouts_give_the_same_turns(spark, fields, record):
    records = spark.createDataFrame([(1, *record, "other")], f"conv_id bigint, {fields}, extra string")
    got = chat.canonical_turns(records).collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "a"), (1, 1, "assistant", "b")]


def test_unknown_layout_is_refused(spark):
    with pytest.raises(ValueError, match="no known record layout"):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id bigint, body string"))
