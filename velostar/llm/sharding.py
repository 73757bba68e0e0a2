"""Assigning documents to shards that stay put when shards are added.

Jump consistent hashing follows each key through a sequence of jumps 0 < j1 < j2 < ..., decided by
the key alone; with n shards the key lives at its last jump below n. Adding shard n moves exactly
the keys that jump to n, about one in n + 1, and no ring table is needed. All of it is column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.llm.common import table, unit_hash

#: Rows numbered together in one window; a shard holds as many such groups as it needs.
ROWS_PER_GROUP = 20_000


def jump(key: Column, shards: int) -> Column:
    """A struct of `at`, the key's shard among `shards`, and `next`, the shard count at which it moves on."""

    def step(state: Column) -> Column:
        at = state["next"]
        return F.struct(at.alias("at"), F.floor((at + 1) / unit_hash(key, at)).cast("long").alias("next"))

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    # Every jump moves at least one shard on, so `shards` steps always suffice.
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)), start, lambda state, _: F.when(state["next"] < shards, step(state)).otherwise(state)
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """`docs` with `shard` (0 to shards - 1), `slot` (its position in the shard, gapless from 0) and
    `grown_shard` (its shard once one more shard exists); these replace columns of the same name.

    Equal keys share a shard; NULL is one key. A shard's rows are numbered in groups of bounded
    size, dealt by a hash of the whole row's position keys, and the groups' sizes give each group
    its first slot. Repeated rows get slots of their own; an empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    groups = max(1, -(-docs.count() // (shards * rows_per_group)))
    plain = docs.drop("shard", "slot", "grown_shard")
    spread = F.pmod(F.xxhash64(F.lit("slot"), *[F.col(f"`{f.name}`") for f in plain.schema if f.dataType.typeName() in ("long", "integer", "string")]), F.lit(groups))
    placed = (
        plain.withColumn("__jump", jump(F.col(key), shards))
        .withColumn("shard", F.col("__jump.at").cast("int"))
        .withColumn("grown_shard", F.when(F.col("__jump.next") == shards, F.lit(shards)).otherwise(F.col("shard")).cast("int"))
        .withColumn("__group", spread)
        .drop("__jump")
    )
    sizes = placed.groupBy("shard", "__group").count()
    before = Window.partitionBy("shard").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    numbered = placed.withColumn("__row", F.row_number().over(Window.partitionBy("shard", "__group").orderBy(key)))
    slot = (F.col("__first") + F.col("__row") - 1).cast("long")
    joined = numbered.join(firsts, ["shard", "__group"]).withColumn("slot", slot)
    return joined.select(*[f"`{c}`" for c in plain.columns], "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents over eight shards by their id, with the size and checksum of their text."""
    docs = table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
    )
    placed = assign_shards(docs, shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
