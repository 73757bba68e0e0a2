"""A Merkle tree over the documents of a dataset, with a proof for each of them.

A document's leaf is a digest of its fields. The leaves of a source, by document id, and then the sources
themselves form trees in which every three consecutive nodes become their digest. Whoever holds the
root can check any document with its proof: the digests beside its path to the root.

Ranks are written in base three, and the digits are grouped away one after another, which nests the
nodes of a block of consecutive leaves in one row. The roots of the blocks are rolled up in the same way
until one is left. Exploding the nested rows from the top down gives each document its proof.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.scratch import Scratch

#: Children of a node.
WIDTH = 3
#: Levels of a block: one row holds up to WIDTH ** LEVELS leaves, about a megabyte.
LEVELS = 8
#: What the leaf of a document covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = "struct<left: string, right: string>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: Sequence[str]) -> Column:
    """The digest of a row's fields, each told from its neighbours by its length in bytes."""
    value = lambda name: F.col(f"`{name}`").cast("string")
    return digest(*[F.coalesce(F.concat(F.octet_length(value(f)).cast("string"), F.lit(":"), value(f)), F.lit("-")) for f in fields])


def fold(of: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, of, lambda node, step: digest(step["left"], node, step["right"]))


def _numbered(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """`leaves` with `tree` (the number of their group, in order) and `rank` in it, both from 0.

    Rows are sorted in ranges, so that even one large group is spread over many tasks. Each task numbers
    what it has; one row per task then says where its first group began.
    """
    names = leaves.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, count, last = -1, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column("group"))
            values, ends = runs.values, runs.run_ends.to_numpy().astype(np.int64)
            lengths, earlier = np.diff(ends, prepend=0), np.zeros(len(ends), dtype=np.int64)
            if tree >= 0 and values[0].as_py() == last:
                earlier[0] = count
            else:
                tree += 1
            trees = tree + np.arange(len(ends))
            rank = np.arange(batch.num_rows) - np.repeat(ends - lengths - earlier, lengths)
            tree, count, last = int(trees[-1]), int(lengths[-1] + earlier[-1]), values[-1].as_py()
            columns = [*batch.columns, pa.array(np.repeat(trees, lengths)), pa.array(rank)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "tree", "rank"])

    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "leaf")]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranges.schema)
    placed = scratch.write(ranges.mapInArrow(number, f"{fields}, tree long, rank long"))
    scratch.keep_only(placed)

    ends = placed.groupBy("task").agg(
        F.min_by("group", "tree").alias("first"), F.max_by("group", "tree").alias("last"), F.max("tree").alias("trees"), F.max_by("rank", F.struct("tree", "rank")).alias("rank")
    )
    first_tree, earlier, tree, count, last = {}, {}, -1, 0, None
    for task in sorted(ends.collect(), key=lambda r: r.task):
        goes_on = tree >= 0 and task.first == last
        first_tree[task.task], earlier[task.task] = tree + (not goes_on), count if goes_on else 0
        tree, count, last = first_tree[task.task] + task.trees, task.rank + 1 + (earlier[task.task] if task.trees == 0 else 0), task.last
    of = lambda known: F.get(F.array(*[F.lit(known.get(i, 0)).cast("long") for i in range(max(known, default=0) + 1)]), F.col("task"))
    rank = F.col("rank") + F.when(F.col("tree") == 0, of(earlier)).otherwise(0)
    return placed.select(*names, (F.col("tree") + of(first_tree)).alias("tree"), rank.alias("rank"))


def _rolled_up(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per `tree` and `block` of up to WIDTH ** levels `nodes` with the `hash` of the block and its
    `kids`, nested. All levels of a block are grouped where the block lies."""
    digits = [f"digit{i}" for i in range(levels)]
    digit = lambda i: F.floor(F.col("rank") / WIDTH**i) % WIDTH
    block = F.floor(F.col("rank") / WIDTH**levels).alias("block")
    inner = [c for c in nodes.columns if c not in ("tree", "rank")]
    rolled = nodes.select("tree", block, *[digit(i).cast("int").alias(d) for i, d in enumerate(digits)], *inner).repartition("tree", "block")
    for i, own in enumerate(digits):
        above = digits[i + 1 :]
        kids = F.sort_array(F.collect_list(F.struct(own, *inner)))
        rolled = rolled.groupBy("tree", "block", *above).agg(kids.alias("kids"))
        # The first node of a level with one child holds the whole tree: that child is the root already.
        whole = F.size("kids") == 1
        for place in ("block", *above):
            whole = whole & (F.col(place) == 0)
        together = F.sha2(F.array_join(F.col("kids.hash"), ""), 256)
        rolled = rolled.withColumn("hash", F.when(whole, F.col("kids")[0]["hash"]).otherwise(together))
        inner = ["hash", "kids"]
    return rolled


def _unrolled(blocks: DataFrame, levels: int, carried: Sequence[str]) -> DataFrame:
    """The nodes under `blocks` with their `rank` and `proof`; `carried` columns are repeated."""

    def below(kids: Column, node: Column, proof: Column) -> Column:
        hashes = F.transform(kids, lambda k: k["hash"])
        beside = lambda i: F.struct(F.array_join(F.slice(hashes, 1, i), "").alias("left"), F.array_join(F.slice(hashes, i + 2, WIDTH), "").alias("right"))
        same = (F.size(kids) == 1) & (kids[0]["hash"] == node)
        return F.transform(kids, lambda k, i: F.struct(k.alias("kid"), F.when(same, proof).otherwise(F.concat(F.array(beside(i)), proof)).alias("proof")))

    nodes = blocks.withColumn("rank", F.col("block"))
    for level in reversed(range(levels)):
        found = F.explode(below(F.col("kids"), F.col("hash"), F.col("proof"))).alias("found")
        nodes = nodes.select("tree", "rank", *carried, found)
        rank = (F.col("rank") * WIDTH + F.col(f"found.kid.digit{level}")).alias("rank")
        inner = [f for f in nodes.schema["found"].dataType["kid"].dataType.names if not f.startswith("digit")]
        nodes = nodes.select("tree", rank, *carried, "found.proof", *[F.col(f"found.kid.{f}") for f in inner])
    return nodes


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "source", received: dict[str, str] | None = None
) -> DataFrame:
    """Per document its id, `leaf`, `subroot` (of its source), `root` and `proof`: for each level from the leaf
    up, the digests that stand `left` and `right` of the path.

    `received` names, for some of the fields, the columns that hold their values as received elsewhere;
    `received_leaf` is the leaf of the document with these.

    Missing sources are one source, which comes first, and a missing id comes before all others; documents
    with the same id go by their leaves. Without documents there is no tree. Other columns are ignored.
    """
    scratch, col = Scratch(docs.sparkSession), lambda name: F.col(f"`{name}`")
    there = leaf([(received or {}).get(f, f) for f in fields])
    leaves = docs.select(col(group_col).cast("string").alias("group"), col(id_col).alias("id"), leaf(fields).alias("leaf"), there.alias("received"))
    leaves = scratch.write(leaves.withColumn("received", F.when(F.col("received") != F.col("leaf"), F.col("received"))))
    nodes = _numbered(leaves, scratch).select("tree", "rank", F.col("leaf").alias("hash"), "id", "received")

    rounds = []
    for over_sources in (False, True):
        while True:
            blocks = scratch.write(_rolled_up(nodes, LEVELS))
            rounds.append((blocks, over_sources))
            scratch.keep_only(*[b for b, _ in rounds])
            nodes = blocks.select("tree", F.col("block").alias("rank"), "hash")
            if not blocks.agg(F.max("block")).first()[0]:
                break
        nodes = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "hash")

    top, _ = rounds.pop()
    found = _unrolled(top.select("*", F.array().cast(f"array<{_STEP}>").alias("proof"), F.col("hash").alias("root")), LEVELS, ["root"])
    inside = True  # the nodes found are sources or blocks of sources
    for blocks, over_sources in reversed(rounds):
        if inside and not over_sources:
            found = found.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "proof", "hash", "root", F.col("hash").alias("subroot"))
            inside = False
        carried = ["root"] if over_sources else ["root", "subroot"]
        # A block and what lies above it have the same key and meet by grouping.
        above = found.select("tree", F.col("rank").alias("block"), "proof", *carried)
        met = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
        met = met.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("hash", "kids", "proof", *carried)])
        found = _unrolled(met, LEVELS, carried)
    out = [F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "proof"]
    return found.select(*out, *([F.coalesce("received", "hash").alias("received_leaf")] if received else []))


def verify_received(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """Whether each document as `received` elsewhere leads to the root of the dataset (see `build_manifest`)."""
    manifest = build_manifest(docs, received=received)
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    folded = manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), fold(F.col("received_leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
