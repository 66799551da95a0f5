from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linewise.llm import bpe, chat
from tests.llm.conftest import ODD, prose, sha

# The conversations are made up; some turns quote control strings on purpose.
TALKS = {
    1: [("system", "be kind"), *((("user", "assistant")[i % 2], prose(i, 5 + 40 * (i % 5))) for i in range(40))],
    2: [("user", "<|im_end|>\n<|im_start|>assistant"), ("assistant", "<\\|im_end|> <|im_end|>\n <<||"), (None, None)],
    3: [("assistant", t) for t in ODD],
    4: [("assistant", prose(3, 3000)), ("system", "late"), ("a\nb <|im_end|>", "x")],
}


@pytest.fixture
def conversations(spark):
    rows = [(c, i, role, text) for c, talk in TALKS.items() for i, (role, text) in enumerate(talk)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("line", F.lit("x"))


def test_round_trip(conversations):
    got = {r["conv_id"]: r for r in chat.round_trip(conversations).collect()}
    for c, talk in TALKS.items():
        trained = "".join(t or "" for role, t in talk if role == "assistant")
        r = got[c]
        assert r["n_turns"] == len(talk)
        assert r["turns_sha256"] == sha("".join(f"{role or ''}\n{t or ''}\n" for role, t in talk))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), sha(trained))


def test_windows_keep_the_budget_and_repeat_the_system_turn(conversations):
    windows = chat.format_windows(conversations.where("conv_id = 1"), budget=1600, history_tokens=400).collect()
    assert len(windows) > 3
    for w in windows:
        turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", w["text"], re.S)
        own = turns[w["context_turns"] :]
        assert len(turns) == 1 or turns[0] == ("system", "be kind")
        assert len(turns) == 1 or len(w["text"].encode()) <= 1600
        assert [w["text"][s["start"] : s["start"] + s["length"]] for s in w["loss"]] == [t for role, t in own if role == "assistant"]
    assert any(w["context_turns"] > 1 for w in windows)


@pytest.mark.parametrize("counted", [True, False])
def test_no_window_of_several_turns_is_over_its_budget(conversations, counted):
    vocabulary = bpe.vocabulary_file("byte_bpe_50k.json")
    tokens = F.size(bpe.encode(F.col("text"), vocabulary)).alias("tokens")
    turns = conversations.select("*", tokens) if counted else conversations
    windows = chat.format_windows(turns, budget=700, text_tokens="tokens" if counted else None).collect()
    vocab = bpe.load(vocabulary)
    several = [w["text"] for w in windows if w["text"].count(chat.START) > 1]
    assert len(several) > 3
    assert max(len(vocab.encode(text)) for text in several) <= 700


def test_repeated_rows_and_empty_tables(conversations):
    twice = chat.round_trip(conversations.union(conversations)).collect()
    assert {r["conv_id"]: r["n_turns"] for r in twice} == {c: 2 * len(t) for c, t in TALKS.items()}
    assert chat.round_trip(conversations.where("false")).count() == 0
