"""Cheap estimates over the fact for large data: distinct customers per month and spend percentiles.

Both use mergeable sketches (HyperLogLog++ registers, quantile summaries) that aggregate
partially on the map side, so a month or the whole fact reduces to one small buffer per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.operators import shared_dir
from velostar.plans.gold import Star

DISTINCT_RSD = 0.01
"""Relative standard deviation of the distinct-count sketch: a 5% error is five deviations."""

EXACT_BELOW = 200
"""Months whose estimate is under this are recounted exactly; a true count under 100 cannot be
estimated at 200 or more with a 1% deviation."""

SPEND_PERCENTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]

ALLOWED_RANK_ERROR = 0.01
"""Allowed distance, as a share of the customers, between a value's rank and p x N."""

QUANTILE_ACCURACY = 10000
"""Quantile summary accuracy: rank error at most N / 10000, well inside the 0.01 x N allowed."""


def approx_monthly_customers(star: Star) -> DataFrame:
    """Estimated distinct customers per month, exact for small months.

    One pass estimates every month with a HyperLogLog++ sketch (one small buffer per month and
    task). Months estimated under EXACT_BELOW, at most one per calendar month of history, are
    collected as a literal list and recounted exactly from their own lines only.
    """
    dated = star.sales_by("customer_key").filter(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), "customer_key"
    )
    estimated = (
        dated.groupBy("order_year", "order_month")
        .agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("estimate"))
        .persist()
    )
    small = [(r[0], r[1]) for r in estimated.filter(F.col("estimate") < EXACT_BELOW).select("order_year", "order_month").collect()]
    result = estimated.withColumn("exact", F.lit(None).cast("long"))
    if small:
        wanted = F.lit(False)
        for y, m in small:
            wanted = wanted | ((F.col("order_year") == y) & (F.col("order_month") == m))
        exact = dated.filter(wanted).groupBy("order_year", "order_month").agg(F.count_distinct("customer_key").alias("exact"))
        result = estimated.join(F.broadcast(exact), ["order_year", "order_month"], "left")
    return result.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        F.coalesce("exact", "estimate").cast("long").alias("approx_customers"),
    ).orderBy("order_year", "order_month")


def customer_spend_quantiles(star: Star, percentiles: Sequence[float] = SPEND_PERCENTILES) -> DataFrame:
    """Approximate percentiles of total spending per customer (unmatched and all-NULL sums left out).

    A quantile summary proposes one spending value per percentile. Where many customers share
    that exact value, the count at or below it can overshoot p x N by more than the allowed 1% of
    N; one more pass over the per-customer sums counts the customers at or below each proposal and
    finds the largest spending below it, and an overshooting proposal is replaced by that value
    when that value's rank is within the allowed distance of p x N.
    """
    spend = (
        star.sales_by("customer_key").filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("spend"))
        .filter(F.col("spend").isNotNull())
        .select("spend")
    )
    # Both passes below read the sums; adding up all sales is done once.
    shared_dir(spend.sparkSession)
    spend = spend.checkpoint()
    ps = [float(p) for p in percentiles]
    proposed = spend.agg(F.percentile_approx("spend", F.array(*[F.lit(p) for p in ps]), QUANTILE_ACCURACY)).first()[0]
    if proposed is None:
        return spend.sparkSession.createDataFrame([], "percentile double, spend bigint")
    # The nine proposals are literals of the refinement pass: one aggregation over the sums.
    refined_cols = [F.count(F.lit(1)).alias("n")]
    for i, v in enumerate(proposed):
        refined_cols.append(F.count(F.when(F.col("spend") <= F.lit(v), 1)).alias(f"at_or_below_{i}"))
        refined_cols.append(F.count(F.when(F.col("spend") < F.lit(v), 1)).alias(f"under_{i}"))
        refined_cols.append(F.max(F.when(F.col("spend") < F.lit(v), F.col("spend"))).alias(f"below_{i}"))
    counted = spend.agg(*refined_cols)
    rows = []
    for i, p in enumerate(ps):
        target = F.lit(p) * F.col("n")
        overshoot = F.col(f"at_or_below_{i}") - target > F.lit(ALLOWED_RANK_ERROR) * F.col("n")
        # The largest spending below the proposal has exactly `under` customers at or below it.
        fits = F.abs(F.col(f"under_{i}") - target) <= F.lit(ALLOWED_RANK_ERROR) * F.col("n")
        step_down = overshoot & fits & F.col(f"below_{i}").isNotNull()
        value = F.when(step_down, F.col(f"below_{i}")).otherwise(F.lit(proposed[i]))
        rows.append(F.struct(F.lit(p).alias("percentile"), value.cast("long").alias("spend")))
    return counted.select(F.inline(F.array(*rows)))
