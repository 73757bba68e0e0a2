"""Finding benchmark questions and answers inside training documents.

Benchmark items and documents are normalised alike: A-Z become lower case and everything but
letters, digits and non-ASCII characters separates words. Every run of 13 words of an item (or the
whole item, if it is shorter) becomes a pattern of one Aho-Corasick automaton, which reads each
document once. The normalisation keeps byte positions, so matches map back to the original text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.common import table, with_python_columns

WINDOW = 13
#: The automaton is sent to every task, so the benchmark's text must stay below this size.
MAX_BENCHMARK_BYTES = 64 << 20

_SPACE = ord(" ")
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else _SPACE for b in range(256)
)

COLUMNS = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: int, end: int>>"


def folded(text: str | None) -> bytes:
    """The text's UTF-8 bytes, lower-cased, with a space for every byte outside words."""
    return (text or "").encode().translate(_FOLD)


def spaced(words: list[bytes]) -> str:
    """Words with a space on each side; one character stands for one byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def item_windows(items: list[tuple[str, str | None]], window: int = WINDOW) -> dict[str, tuple[int, list[str]]]:
    """Each pattern with its length in words and the ids of the items it occurs in."""
    found: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item_id, text in items:
        words = folded(text).split()
        for start in range(max(1, len(words) - window + 1) if words else 0):
            part = words[start : start + window]
            pattern = spaced(part)
            found[pattern] = (len(part), found[pattern][1] | {item_id})
    return {p: (n, sorted(ids)) for p, (n, ids) in found.items()}


def _scan(text: str | None, automaton) -> tuple[int, int, list[str], list[dict[str, int]]]:
    plain = folded(text)
    words = plain.split()
    matches = list(automaton.iter(spaced(words))) if words and automaton else []
    if not matches:
        return len(words), 0, [], []
    gaps = np.cumsum([0] + [len(w) + 1 for w in words])  # where the space before each word stands
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    ids: set[str] = set()
    for end, (length, item_ids) in matches:
        last = int(np.searchsorted(gaps, end))
        edges[last - length] += 1
        edges[last] -= 1
        ids.update(item_ids)
    hit = np.cumsum(edges[:-1]) > 0
    # Back to the original: a word starts where a word byte follows another byte.
    inside = np.concatenate(([False], np.frombuffer(plain, np.uint8) != _SPACE, [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    chars = np.concatenate(([0], np.cumsum((np.frombuffer((text or "").encode(), np.uint8) & 0xC0) != 0x80)))
    run = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    spans = [{"start": int(chars[turns[2 * a]]), "end": int(chars[turns[2 * b - 1]])} for a, b in zip(run[::2], run[1::2])]
    return len(words), int(hit.sum()), sorted(ids), spans


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> list[tuple[str, str | None]]:
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; pass at most {MAX_BENCHMARK_BYTES} at a time")
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).collect()
    return [(r[0], r[1]) for r in rows]


def _prepare(benchmark: DataFrame, id_col: str, item_text_col: str, text_col: str):
    patterns = item_windows(_items(benchmark, id_col, item_text_col))

    def prepare():
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for pattern, value in patterns.items():
            automaton.add_word(pattern, value)
        automaton.make_automaton()

        def columns(batch: pa.RecordBatch) -> dict[str, list]:
            rows = [_scan(t.as_py(), automaton if patterns else None) for t in batch.column(batch.schema.get_field_index(text_col))]
            n_words, n_hit, ids, spans = (list(c) for c in zip(*rows)) if rows else ([], [], [], [])
            dirty = [h > 0 and 20 * h >= n for n, h in zip(n_words, n_hit)]
            return {"n_words": n_words, "n_hit": n_hit, "item_ids": ids, "hit_spans": spans, "clean": [not d for d in dirty]}

        return columns

    return prepare


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """`docs` with `n_words`, `n_hit` (words inside a benchmark window), `item_ids` (items found,
    sorted as text) and `hit_spans` (character ranges of the original text covered by hits).

    NULL or wordless texts have no words and no hits; an item without words matches nothing, and
    a NULL item id appears as empty text. Repeated documents are judged one by one. Columns of
    `docs` with one of the new names are replaced.
    """
    return with_python_columns(docs, COLUMNS, _prepare(benchmark, id_col, item_text_col, text_col))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of which less than a twentieth of the words lies in benchmark windows, unchanged."""
    return with_python_columns(docs, "clean boolean", _prepare(benchmark, "item_id", "text", text_col), keep="clean")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text, and from which items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "hit_spans",
    )
