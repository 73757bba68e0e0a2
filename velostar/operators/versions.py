"""Version histories: deriving validity ends from the next version's start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.operators.keys import with_surrogate_key


def close_versions(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Add `end`: the day before the next version of the same key starts; NULL for the newest.

    Versions are ordered by start (NULL first) and then `tie_breakers`; NULL keys form one group.

    Every row is numbered by (key, start, tie breakers) with range partitioning, which splits even a
    single key's rows across partitions. A row's next version is the row numbered one higher if it has
    the same key: an equi-join on a unique number, evenly spread.
    """
    order = [F.col(key).asc_nulls_first(), F.col(start).asc_nulls_first(), *tie_breakers]
    numbered = with_surrogate_key(df, "_version_seq", order).df
    following = numbered.select(
        (F.col("_version_seq") - 1).alias("_version_seq"),
        F.col(key).alias("_next_key"),
        F.col(start).alias("_next_start"),
    )
    joined = numbered.join(following, "_version_seq", "left")
    same_key = F.col(key).eqNullSafe(F.col("_next_key"))
    ended = joined.withColumn(end, F.when(same_key, F.date_sub(F.to_date("_next_start"), 1)))
    return ended.drop("_version_seq", "_next_key", "_next_start")
