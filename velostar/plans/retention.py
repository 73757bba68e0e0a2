"""How likely customers are to order again in the coming half-year.

Customers who ordered on many days come back more often than others. How much more often is read from
the two half-years before the forecast: of the customers with as many order days at their start, the share
that ordered in them is the estimate. Only counts are compared, so a rerun gives the same values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = 6
"""Length of the period that is forecast, and of those it is learnt from."""

LEARNT_PERIODS = 2
"""Periods before a forecast that it is learnt from."""

HISTORY_MONTHS = 48
"""How far back order days count, the same for every period."""

PRIOR_CUSTOMERS = 10
"""Weight of the share among all customers where few had as many order days."""


def _months_from(day: date, months: int) -> date:
    month = day.year * 12 + day.month - 1 + months
    return date(month // 12, month % 12 + 1, 1)


def _standings(sales: DataFrame, starts: list[date]) -> DataFrame:
    """For every customer known at each of `starts`: the magnitude of its order days and whether it `ordered` in the period."""
    days = sales.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day")).dropna().distinct()

    def standing(start: date) -> Column:
        between = lambda a, b: F.count_if((F.col("day") >= F.lit(_months_from(start, a))) & (F.col("day") < F.lit(_months_from(start, b))))
        return F.struct(
            F.lit(start).alias("start"),
            (F.min("day") < F.lit(start)).alias("known"),
            # The number of binary digits: 0, 1-2, 3-6, 7-14 days and so on.
            F.length(F.bin(between(-HISTORY_MONTHS, 0) + 1)).alias("activity"),
            (between(0, MONTHS) > 0).alias("ordered"),
        )

    standings = days.groupBy("customer_id").agg(F.array(*[standing(s) for s in starts]).alias("standings"))
    return standings.select("customer_id", F.inline("standings")).filter("known").drop("known")


def customer_order_forecast(sales: DataFrame, customers: DataFrame, coming: date) -> DataFrame:
    """`order_probability` of every earlier customer for the half-year from `coming` (the first of a month) on.

    The half-year before is forecast too, from what was known at its start, and compared with whether the
    customer `ordered`; for the coming one that is NULL. Without any earlier customers the estimate is one half.
    """
    forecasts = [_months_from(coming, -MONTHS), coming]
    starts = [_months_from(coming, -MONTHS * i) for i in range(LEARNT_PERIODS + 2)]
    known = customers.select(F.col("cst_id").alias("customer_id")).dropna().distinct()
    standings = _standings(sales, starts).join(known, "customer_id", "left_semi")
    later = F.array(*[F.add_months("start", MONTHS * i) for i in range(1, LEARNT_PERIODS + 1)])
    learnt = standings.select(F.explode(later).alias("start"), "activity", F.col("ordered").cast("int").alias("ordered"))
    learnt = learnt.filter(F.col("start").isin(forecasts))
    # One row per forecast, and one per forecast and magnitude.
    overall = learnt.groupBy("start").agg((F.sum("ordered") / F.count("*")).alias("share"))
    alike = learnt.groupBy("start", "activity").agg(F.sum("ordered").alias("came"), F.count("*").alias("of"))
    rows = standings.filter(F.col("start").isin(forecasts)).join(overall, "start", "left").join(alike, ["start", "activity"], "left")
    came, of, share = F.coalesce("came", F.lit(0)), F.coalesce("of", F.lit(0)), F.coalesce("share", F.lit(0.5))
    return rows.select(
        F.col("start").alias("forecast_date"),
        "customer_id",
        ((came + share * PRIOR_CUSTOMERS) / (of + PRIOR_CUSTOMERS)).alias("order_probability"),
        F.when(F.col("start") < F.lit(coming), F.col("ordered")).alias("ordered"),
    )
