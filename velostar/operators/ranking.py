"""Ranking and magnitude helpers shared by the exploration queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def magnitude(df: DataFrame, by: str, measure: Column, name: str, descending: bool = True) -> DataFrame:
    """One row per value of `by` with an aggregate `measure` named `name`, largest first.

    `by` groups exactly as stored; NULL is one group. The aggregation is partial on the map side,
    so a hot group costs one row per map task in the shuffle.
    """
    out = df.groupBy(by).agg(measure.alias(name))
    order = F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()
    return out.orderBy(order, F.col(by).asc_nulls_first())


def rank_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_name: str) -> DataFrame:
    """The first `n` rows in `order_by` order with a 1-based rank column.

    The limit runs first as a top-k (each task keeps its best `n`), so the numbering window only
    ever sees `n` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))
