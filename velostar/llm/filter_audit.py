"""What each filter of a corpus removes, alone and after others, for every order of the filters.

All documents are counted by part and by which filters they fail: one small table of 2 x 2 x 2 x 2 x 2
counts per part. Whatever a step removes or keeps is a sum over that table, with "passes", "fails" or
"either" chosen along each filter's axis, so no order is ever run over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.llm.common import slices, table

#: The filters, each named by a letter. A text fails A with under 200 words, B if under half of its words
#: are different, C with over 3% capital letters, D if it holds a symbol and E if an earlier document has it too.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"

MEASURES = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()


def text_failures(text: str) -> int:
    """The filters A to D that the text fails, as a sum of powers of two."""
    data = text.encode()
    words, without = data.split(), lambda those: len(data) - len(data.translate(None, those))
    failed = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * without(CAPITALS) > 3 * len(text), without(SYMBOLS) > 0
    return sum(bit << i for i, bit in enumerate(failed))


def document_failures(docs: DataFrame) -> DataFrame:
    """`id`, `part`, `cell` (see `text_failures`) and a digest of the text for the rows of `docs` (id, part, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            for rows in slices(batch):
                texts = [t.as_py() or "" for t in rows.column(2)]
                cells = pa.array([text_failures(t) for t in texts], pa.int32())
                digests = pa.array([sha256(t.encode()).digest() for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), cells, digests], names=["id", "part", "cell", "digest"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, part string, cell int, digest binary")


def count_cells(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Per `part` and `cell`, now with the copies, the numbers of documents, of good and of toxic ones.

    Of all documents with one text, the one with the smallest id is the original. Copies are added up
    before they meet, so a text that a third of all documents share is no more work than others.
    """
    known = labels.groupBy("id").agg(*[F.max(c).alias(c) for c in ("good", "toxic")]).filter("id IS NOT NULL")
    one = F.lit(1).cast("long")
    rows = failures.join(known, "id", "left").select("*", *[F.coalesce(c, F.lit(0)).cast("long").alias(f"_{c}") for c in ("good", "toxic")])
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "part", "cell", one.alias("n"), F.col("_good").alias("good"), F.col("_toxic").alias("toxic"))
    alike = rows.groupBy("digest", "part", "cell").agg(
        F.count("*").alias("n"), F.sum("_good").alias("good"), F.sum("_toxic").alias("toxic"), F.min(first).alias("first")
    )
    original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    alike = alike.withColumn("original", original)
    of = lambda c: F.when(F.col("original"), F.col("first")[c]).otherwise(0)
    passing = F.struct("cell", *[of(c).alias(c) for c in ("n", "good", "toxic")])
    copies = F.struct((F.col("cell") + COPY).alias("cell"), *[(F.col(c) - of(c)).alias(c) for c in ("n", "good", "toxic")])
    cells = alike.select("part", F.explode(F.array(passing, copies)).alias("of")).select("part", "of.*")
    return cells.groupBy("part", "cell").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def contract(counts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The orders of the filters, and for each order, step and measure the sums over one part's counts.

    `counts` holds documents, good and toxic ones, each with an axis per filter: 0 passes, 1 fails.
    """
    size = len(FILTERS)
    passes, fails, either = np.array([[1, 0], [0, 1], [1, 1]])
    orders = list(permutations(range(size)))
    chosen = np.empty((4, len(orders), size, size, 2), dtype=np.int64)  # what is asked, order, step, axis, passes or fails
    for i, order in enumerate(orders):
        for step, own in enumerate(order):
            chosen[:2, i, step] = either
            chosen[:2, i, step, list(order[:step])] = passes
            chosen[2, i, step], chosen[3, i, step] = either, passes
            chosen[0, i, step, own], chosen[1:, i, step, own] = passes, fails
    axes = "abcdefgh"[:size]
    terms = ",".join(f"xyz{a}" for a in axes)
    sums = np.einsum(f"m{axes},{terms}->mxyz", counts, *np.moveaxis(chosen, 3, 0), optimize="greedy")
    kept, removed, failing, alone = sums[0]
    own = np.array(orders)
    shapley = np.bincount(own.ravel(), weights=removed.ravel()).astype(np.int64)[own]
    found = np.stack([kept, removed, failing - removed, alone, sums[1, 1], sums[2, 1], shapley], axis=2)
    return ["".join(FILTERS[f] for f in order) for order in orders], found


def audit_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For each part, order of the filters (`filter_order`) and `step`: the documents `kept` after it, `removed`
    by it, `redundant` (fail its filter but are gone already), failing only its filter (`unique_fails`), the
    good and toxic ones among the removed, and what its filter removes over all orders (`shapley`).

    `labels` has `quality` and `toxic`, 1 for good and for toxic documents; unlabelled ones are neither. A NULL
    part counts as '', a NULL text as empty and a NULL id as larger than all others; of rows that repeat id
    and text all but one are copies. Without documents there are no parts. Other columns are ignored.
    """
    col = lambda name: F.col(f"`{name}`")
    plain = docs.select(col(id_col).alias("id"), F.coalesce(col(part_col).cast("string"), F.lit("")).alias("part"), col(text_col).alias("text"))
    known = labels.select(col(id_col).alias("id"), *[F.coalesce(F.col(c) == 1, F.lit(False)).cast("int").alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))])
    cells = count_cells(document_failures(plain), known)
    tables = cells.groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(*batch.to_pydict().values()):
                counts = np.zeros((3, 1 << len(FILTERS)), dtype=np.int64)
                for cell in cells:
                    counts[:, cell["cell"]] = cell["n"], cell["good"], cell["toxic"]
                # The last filter is the highest bit, thus the first axis.
                by_filter = counts.reshape(3, *[2] * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1))
                orders, found = contract(by_filter)
                steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))
                columns = [pa.array([part] * len(steps)), pa.array(np.repeat(orders, len(FILTERS)).tolist()), pa.array(steps)]
                columns += [pa.array(m) for m in found.reshape(-1, len(MEASURES)).T]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "filter_order", "step", *MEASURES])

    return tables.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES))


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_filters(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
