"""Stored summaries of each month's buyers, from which distinct customers of any period are estimated.

A summary is a theta sketch: it keeps the smallest hashes of the customer ids, so two summaries merge into
that of both months together, and customers of several months count once. Up to `2 ** SKETCH_BITS` customers
it holds all of them and counts exactly; beyond that the standard error is below 1%.

A delivery reads and replaces the summaries of its own months only. Adding the same lines again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.operators import shared_dir
from velostar.sources.store import TableStore

SUMMARIES = ("gold", "monthly_buyers")
SKETCH_BITS = 14


def add_buyers(store: TableStore, sales: DataFrame) -> None:
    """Add the cleansed lines of the snapshot or of deliveries to the summaries of their months.

    `sales` has `sls_cust_id`, `sls_order_dt`, and `received_at` and `batch_id` of the delivery (NULL for the
    snapshot). Lines without an order date belong to no month; those without a customer add no buyer.
    """
    shared_dir(store.spark)
    month = (F.year("sls_order_dt") * 100 + F.month("sls_order_dt")).cast("long")
    new = sales.filter(F.col("sls_order_dt").isNotNull()).groupBy(month.alias("month"))
    # One row per calendar month, stored so that the replaced summaries are not read while they are written.
    new = new.agg(
        F.theta_sketch_agg("sls_cust_id", SKETCH_BITS).alias("buyers"), F.max(F.struct("received_at", "batch_id")).alias("last")
    ).checkpoint()
    stored = store.read_deliveries(*SUMMARIES, by="month")
    if stored is not None:
        new = new.unionByName(stored.join(new.select("month"), "month", "left_semi"))
    merged = new.groupBy("month").agg(F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers"), F.max("last").alias("last"))
    store.write_deliveries(merged.checkpoint(), *SUMMARIES, by="month")


def buyers_by_period(store: TableStore) -> DataFrame:
    """Estimated distinct customers of every month, quarter and year with sales, from the stored summaries alone.

    `last_batch_id` is the delivery with a line in the period that arrived last, NULL if only the snapshot has any.
    """
    summaries = store.read_deliveries(*SUMMARIES, by="month")
    first_day = F.make_date((F.col("month") / 100).cast("int"), (F.col("month") % 100).cast("int"), F.lit(1))
    periods = [F.struct(F.lit(p).alias("period"), F.trunc(first_day, p).alias("period_start")) for p in ("month", "quarter", "year")]
    spread = summaries.select("buyers", "last", F.inline(F.array(*periods)))
    return spread.groupBy("period", "period_start").agg(
        F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_BITS)).alias("approx_customers"),
        F.max("last")["batch_id"].alias("last_batch_id"),
    )
