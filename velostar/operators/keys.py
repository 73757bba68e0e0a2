"""Dense surrogate keys 1..N in a global order, without a single-partition window.

A global `row_number()` sends every row to one task. Instead the rows are range-partitioned on the
full sort key (Spark samples the key to choose balanced bounds, so no partition holds more than its
share unless one sort key value does), sorted within each partition and numbered locally.
Per-partition row counts, one number per partition, become running offsets held as a literal array;
the key is offset + local position + 1.

The numbered partitions are written to the shared checkpoint folder before they are counted, so that
every consumer reads the same numbering: running the range exchange again could sample other bounds
and number the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.operators.storage import shared_dir

@dataclass(frozen=True)
class Keyed:
    """A DataFrame with its surrogate key column and its exact row count."""

    df: DataFrame
    rows: int

    def release(self) -> None:
        """Nothing to free: the numbering lives in the checkpoint folder, which Spark's cleaner looks after."""


POSITION_BITS = 33
"""monotonically_increasing_id puts the partition index above the low 33 bits of the row position."""


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column],
    num_partitions: int | None = None,
) -> Keyed:
    """Number the rows of `df` 1..N without gaps in `order_by` order into a long column `name`.

    Rows tied on every sort column get consecutive keys in an unspecified order.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_key_part", F.spark_partition_id())
        .withColumn("_key_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))
    )
    shared_dir(spark)
    local = local.checkpoint()
    # At most one number per partition.
    sizes = dict(local.groupBy("_key_part").agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for part in range(max(sizes, default=0) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = F.get(F.array(*[F.lit(x).cast("long") for x in offsets]), F.col("_key_part"))
    keyed = local.withColumn(name, (offset + F.col("_key_pos") + 1).cast("long")).drop("_key_part", "_key_pos")
    return Keyed(keyed, running)
