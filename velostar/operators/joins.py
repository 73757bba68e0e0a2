"""Left lookups of dimension rows, with a size-checked broadcast.

A fact table looks up attributes in a dimension on a business or surrogate key. When the dimension
is provably small (its row count times a conservative row width is under the broadcast limit), it
is broadcast and the fact is not shuffled at all. Otherwise both sides are shuffled on the key and on a
hash of it. Rows without a key, which match nothing, get a hash of the whole row instead, so they
spread over all tasks; the partitions of other hot keys are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

STRING_WIDTH = 64
"""Bytes assumed per string value when sizing a broadcast; conservative against long names."""


SPREAD = 100_000
"""Groups over which rows without a key are spread."""


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Upper estimate of the in-memory size of `rows` rows of `df`."""
    width = 16
    for field in df.schema.fields:
        width += STRING_WIDTH if isinstance(field.dataType, StringType) else 8
    return rows * width


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (10 MB when disabled or unset)."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        value = int(str(raw).lower().rstrip("b"))
    except ValueError:
        value = 10 * 1024 * 1024
    return value if value > 0 else 10 * 1024 * 1024


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    *,
    dim_rows: int | None = None,
    max_broadcast_bytes: int | None = None,
    spread_hot_keys: bool = True,
) -> DataFrame:
    """Left-join every `dim` row whose `dim_key` equals the fact row's `fact_key`.

    Unmatched fact rows keep NULL dimension columns; a key with several dimension rows repeats
    the fact row. With `dim_rows` known (numbered dimensions report their exact count), the
    broadcast is decided here; otherwise the optimizer decides from its own size statistics. Column names of the two sides other than the keys must not collide. Pass
    `spread_hot_keys=False` when the left side holds at most one row per key (an aggregate), so
    a plain shuffle join is already balanced.
    """
    dim = dim.filter(F.col(dim_key).isNotNull())
    if dim_rows is None:
        # Size unknown without another job: leave the choice to the optimizer, whose file-size
        # statistics and runtime (adaptive) join selection broadcast only a side measured small.
        return fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    limit = broadcast_limit(fact) if max_broadcast_bytes is None else max_broadcast_bytes
    if estimated_bytes(dim, dim_rows) <= limit:
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], "left")
    if not spread_hot_keys:
        return fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    return spread_left_join(fact, dim, fact_key, dim_key)


def spread_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Shuffle left join that deals fact rows with a NULL key evenly."""
    kind = dim.schema[dim_key].dataType
    # Small numbers, which shuffle files compress well; the key itself deals out the rows that have one.
    spread = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(SPREAD)).cast("int")
    row = spread(*[F.col(f"`{c}`") for c in fact.columns])
    key = spread(F.col(fact_key).cast(kind))
    left = fact.withColumn("_spread", F.when(F.col(fact_key).isNull(), row).otherwise(key))
    right = dim.withColumn("_dim_spread", spread(F.col(dim_key)))
    matches = (left[fact_key] == right[dim_key]) & (left["_spread"] == right["_dim_spread"])
    return left.join(right, matches, "left").drop("_spread", "_dim_spread")
