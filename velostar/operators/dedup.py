"""Keeping the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Drop rows with a NULL key, then keep the first row per key in `order_by` order.

    Written as `row_number() == 1` so Spark inserts a partial `WindowGroupLimit` before the
    shuffle: every map task keeps one row per key, so a key with a huge number of revisions does
    not move all of them to one reducer.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.filter(not_null)
        .withColumn("_latest_rank", F.row_number().over(w))
        .filter(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )
