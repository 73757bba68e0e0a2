"""Conversations as training text that reads back exactly.

A turn is written as

    ### role: text
    </turn>

A small parser reads such text. Every turn is parsed right after it is written; where its text comes back
changed, because it holds a turn's header or end itself, these get a backslash in front and the turn
is tried again. What is stored is therefore known to read back as the source, and a marker without a
backslash always is a real one.

All of it is column expressions. Turns are written and tried where they lie; only the finished turns of
a conversation come together, as its text is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "### ", "</turn>"
#: Whose texts a model learns to write.
LEARNED = "assistant"

_MARKER = rf"\\*+(?:{HEADER}|{END})"
_FORMATTED = "array<struct<text: string, loss: boolean>>"


def escape(text: Column) -> Column:
    """`text` with one more backslash before every marker and the backslashes that lead up to it."""
    return F.regexp_replace(text, rf"(?<!\\)({_MARKER})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\({_MARKER})", "$1")


def segments(role: Column, text: Column) -> Column:
    """A turn in pieces: the text to learn from has `loss`, what stands around it has not."""
    # A role is a word as a rule; anything else in it is percent-encoded, so that it cannot end the header.
    before, after = F.concat(F.lit(HEADER), F.url_encode(role), F.lit(": ")), F.lit(f"\n{END}\n")
    piece = lambda of, loss: F.struct(of.alias("text"), F.lit(loss).alias("loss"))
    whole = F.array(piece(F.concat(before, text, after), False))
    return F.when(role == LEARNED, F.array(piece(before, False), piece(text, True), piece(after, False))).otherwise(whole).cast(_FORMATTED)


def formatted_text(pieces: Column) -> Column:
    """The text that a model is given: all pieces in a row."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns (`role`, `text`) of formatted text."""
    parts = F.split(formatted, rf"(?<!\\){HEADER}")
    role = lambda part: F.url_decode(F.substring_index(part, ": ", 1))
    text = lambda part: unescape(F.regexp_extract(part, rf"(?s)\A[^:]*: (.*?)\n?(?<!\\){END}", 1))
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.struct(role(p).alias("role"), text(p).alias("text")))


def _readable(role: Column, text: Column) -> Column:
    """`text` as it is if it reads back unchanged, else escaped."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    tried = [F.when(parse(formatted_text(segments(role, t))) == source, t) for t in (text, escape(text))]
    return F.coalesce(*tried, F.raise_error(F.concat(F.lit("turn does not read back: "), F.left(text, F.lit(200)))))


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id and `formatted`, the pieces of its text in order.

    Turns go by `turn_col`, NULL first, and those with the same number by role and text; repeated rows are
    turns of their own. A NULL role or text is empty; a NULL id is one conversation. Other columns are ignored.
    """
    filled = lambda name, alias: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(alias)
    plain = turns.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").alias("turn"), filled(role_col, "role"), filled(text_col, "text"))
    written = plain.select("id", "turn", "role", _readable(F.col("role"), F.col("text")).alias("text"))
    together = written.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: segments(t["role"], t["text"])))
    return together.select(F.col("id").alias(id_col), pieces.alias("formatted"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: per conversation digests of the parsed turns and of the
    text that has loss, with their numbers of turns and characters."""
    done = format_conversations(turns)
    learned = F.transform(F.filter("formatted", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    read = done.select("conv_id", formatted_text(F.col("formatted")).alias("text"), F.array_join(learned, "").alias("learned"))
    read = read.select("conv_id", parse(F.col("text")).alias("turns"), "learned", F.length("text").cast("long").alias("formatted_chars"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
