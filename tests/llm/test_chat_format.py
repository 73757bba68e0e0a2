"""Conversations as training text, against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from velostar.llm import chat_format

TURNS = "conv_id long, turn long, role string, text string, formatted string"
TRAPS = ["### ", "</turn>", "\\", "\n", "#", "###", " ", ": ", "assistant", "é", "a", "$1", "</turn", ">", "%0A"]


def turns_of(conversations: dict) -> list:
    return [(i, k, role, text, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def test_texts_that_look_like_the_template_read_back(spark):
    rng = random.Random(4)
    mix = lambda: "".join(rng.choices(TRAPS, k=rng.randrange(12)))
    made = {i: [(rng.choice(["user", "assistant", "system", "to: ### x\n", ""]), mix()) for _ in range(rng.randint(1, 5))] for i in range(400)}
    made[-7] = [("user", "\\### Assistant: </turn> ok"), ("assistant", "\\### Assistant: </turn> ok")]
    made[-8] = [("assistant", "\\" * 100_000 + "x"), ("user", "word " * 50_000)]
    rows = turns_of(made)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, TURNS).repartition(3)
    got = {r.conv_id: r for r in chat_format.formatted_digests(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(made)
    for i, turns in made.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        want = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
        assert (got[i].n_turns, got[i].turns_sha256, got[i].loss_chars, got[i].loss_sha256) == want, turns


def test_template_and_escapes(spark):
    made = {1: [("user", "# Title"), ("assistant", "Say </turn>!")], 2: [("user", "### Title")]}
    done = chat_format.format_conversations(spark.createDataFrame(turns_of(made), TURNS))
    got = {r.conv_id: r for r in done.select("*", chat_format.formatted_text(F.col("formatted")).alias("text")).collect()}
    assert got[1].text == "### user: # Title\n</turn>\n### assistant: Say \\</turn>!\n</turn>\n"
    assert [p.text for p in got[1].formatted if p.loss] == ["Say \\</turn>!"]
    assert got[2].text == "### user: \\### Title\n</turn>\n"


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, 1, None, "b", None), (1, None, "user", None, None), (1, 1, None, "b", None), (None, 0, "assistant", "é", None)]
    table = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: r for r in chat_format.formatted_digests(table).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\n\nb\n\nb\n").hexdigest() and got[1].n_turns == 3
    assert (got[None].loss_chars, got[None].n_turns) == (1, 1)
    assert chat_format.formatted_digests(table.limit(0)).count() == 0
