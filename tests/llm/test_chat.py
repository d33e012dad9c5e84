"""Layouts become turns, and formatted conversations read back exactly. All texts are made up."""

import hashlib
import itertools
import random

import pytest

from peerlens.llm import chat


def formatted(df):
    return chat.format_chats(chat.canonical_turns(df))


def test_round_trip_of_control_strings(spark):
    rng = random.Random(1)
    parts = ["<", "|", "\\", "\\\\", "[", "INST]", "/INST]", "s>", "/s>", "<|turn|>", "<|text|>", "<|end|>", "é", "\n", " ", "<SYS>>", ""]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    texts += ["".join(x) for x in itertools.product("<\\|", repeat=4)] + ["a " * 100_000]
    rows = [(i // 4, i % 4, rng.choice(["user", "assistant", "<|end|>\\"]), text) for i, text in enumerate(texts)]
    out = formatted(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    for row in out.select("conv_id", "formatted", chat.read_turns(out.formatted).alias("back"), chat.learned_text(out.pieces).alias("learned")).collect():
        said = [(r[2], r[3]) for r in rows if r[0] == row.conv_id]
        assert [tuple(turn) for turn in row.back] == said
        assert row.learned == "".join(text for role, text in said if role == "assistant")
        assert row.formatted.count("<|") == 3 * len(said) and "[INST]" not in row.formatted and "</s>" not in row.formatted


def test_turn_rows_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, 1, "assistant", None, "x"), (1, 0, "user", "hi", "x"), (1, 0, "user", "hi", "x"), (2, None, None, "?", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns string")
    got = {r.conv_id: r for r in chat.chat_digest(formatted(df)).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 0
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhi\nuser\nhi\nassistant\n\n").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n?\n").hexdigest()
    assert formatted(df.limit(0)).count() == 0


@pytest.mark.parametrize("kind, row, turns", [
    ("messages array<struct<role: string, content: string, name: string>>", ([("system", "s", "n"), ("user", None, "n")],), [("system", "s"), ("user", "")]),
    ("conversations array<struct<from: string, value: string>>", ([("human", "q"), ("gpt", "a")],), [("user", "q"), ("assistant", "a")]),
    ("instruction string, input string, output string", ("do", "this", "done"), [("user", "do\n\nthis"), ("assistant", "done")]),
    ("instruction string, input string, output string", ("do", None, "done"), [("user", "do"), ("assistant", "done")]),
    ("prompt string, completion string", ("q", "a"), [("user", "q"), ("assistant", "a")]),
    ("prompt string, response string, messages array<struct<role: string, content: string>>", (None, None, [("user", "q")]), [("user", "q")]),
    ("prompt string, response string", (None, "a"), []),
])
def test_layouts(spark, kind, row, turns):
    df = spark.createDataFrame([(1, *row)], f"conv_id bigint, {kind}")
    assert [tuple(turn) for turn in chat.canonical_turns(df).first().turns] == turns


def test_unknown_layout_is_an_error(spark):
    with pytest.raises(ValueError, match="no chat layout"):
        chat.canonical_turns(spark.range(1).withColumnRenamed("id", "conv_id"))


def test_turn_rows_beside_another_layout(spark):
    # Made-up conversations.
    rows = [(1, 1, "assistant", "Hello", None), (1, 0, "user", "Hi", None), (1, 2, "user", None, None),
            (2, None, None, None, [("user", "Why?"), ("assistant", "So.")]), (3, None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, messages array<struct<role: string, content: string>>")
    got = {r.conv_id: [tuple(turn) for turn in r.turns] for r in chat.canonical_turns(table).collect()}
    assert got == {1: [("user", "Hi"), ("assistant", "Hello"), ("user", "")], 2: [("user", "Why?"), ("assistant", "So.")], 3: []}
