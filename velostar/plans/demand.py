"""Demand per product: monthly forecasts for purchasing, and products that hardly sell.

The forecast is an average month of the product's recent past, with or without the growth of the whole
shop, times a factor. Each product gets the window, growth and factor that would have foretold its last
known year best; as one product's year says little, what worked for all products counts more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions import join_key
from velostar.operators import shared_dir
from velostar.plans.silver import SILVER_PRODUCTS_SQL, SILVER_SALES_SQL

WINDOWS = (6, 12, 24, 36)
"""Months of the past that can make an average month."""
FACTORS = (0.0, 0.5, 0.7, 0.8, 0.9, 1.0, 1.1, 1.25)
"""Rarely sold products have many months below their average, so a lower forecast can be nearer."""
SHARED_WEIGHT = 10.0
"""Weight of the errors over all products against those of the product itself."""
PAST = max(WINDOWS) + 12
"""Months a forecast looks back: a window before the year on which it is tried."""


def _month(day: str) -> Column:
    """A running number of the day's month."""
    return F.year(day) * 12 + F.month(day) - 1


def candidates(past: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Every possible forecast of the next twelve months: products x choices x months.

    `past` holds the units per product and month, `totals` those of all products together.
    """
    found = []
    for window in WINDOWS:
        months = np.arange(window) - (window - 1) / 2
        recent = totals[-window:]
        growth = recent @ months / (months @ months) / max(recent.mean(), 1e-9)
        ahead = (window + 1) / 2 + np.arange(12)
        average = past[:, -window:].mean(1)
        for slope in (0.0, growth):
            found.append(np.maximum(average[:, None] * (1 + slope * ahead), 0))
    return np.concatenate([np.stack(found, 1) * factor for factor in FACTORS], 1)


def errors(past: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How far each choice would have missed the last twelve months of `past`, in thousandths of a unit."""
    missed = np.abs(candidates(past[:, :-12], totals[:-12]) - past[:, None, -12:]).sum(2)
    return np.round(1000 * missed).astype(np.int64)


def forecasts(past: np.ndarray, totals: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The next twelve months of each product, given the `shared` errors over all products."""
    own = errors(past, totals)
    score = own / (own.min(1, keepdims=True) + 1000) + SHARED_WEIGHT * shared / max(shared.min(), 1)
    return candidates(past, totals)[np.arange(len(past)), score.argmin(1)]


def _arrays(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("units").flatten().to_numpy().astype(float).reshape(batch.num_rows, -1)


def product_demand_forecast(sales: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Units per product and month of `year`, for which `actual_units` are known, and of the year after.

    Each year's forecast uses only earlier sales lines, so the first year shows how far the second can be
    trusted. It covers the products sold before `year`. Sums over all products, one number per month
    and per choice, are all that is gathered.
    """
    first, years = year * 12 - PAST, (year, year + 1)
    dated = sales.filter(F.col("sls_order_dt").isNotNull() & (F.year("sls_order_dt") <= year) & F.col("sls_prd_key").isNotNull())
    monthly = dated.groupBy(join_key("sls_prd_key").alias("product_number"), _month("sls_order_dt").alias("month"))
    monthly = monthly.agg(F.coalesce(F.sum(F.col("sls_quantity").cast("long")), F.lit(0)).alias("units"))
    known = products.select(join_key("prd_key").alias("product_number")).distinct()
    recent = F.filter(F.collect_list(F.struct("month", "units")), lambda m: m["month"] >= first)
    by_month = monthly.groupBy("product_number").agg(F.min("month").alias("since"), F.map_from_entries(recent).alias("of"))
    months = F.sequence(F.lit(first), F.lit(year * 12 + 11))
    units = F.transform(months, lambda m: F.coalesce(F.try_element_at("of", m), F.lit(0)).cast("long"))
    histories = by_month.filter(F.col("since") < year * 12).join(known, "product_number", "left_semi").select("product_number", units.alias("units"))
    # Read three times below; all sales are added up once.
    shared_dir(histories.sparkSession)
    histories = histories.checkpoint()

    def added_up(df: DataFrame, column: str) -> np.ndarray:
        sums = df.select(F.posexplode(column).alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").collect()
        return np.array([float(r.n) for r in sums])

    totals = added_up(histories, "units")
    pasts = [slice(0, PAST), slice(12, PAST + 12)]

    def try_choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                missed = [errors(_arrays(batch)[:, p], totals[p]).sum(0) for p in pasts]
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(missed)], pa.list_(pa.int64()))], names=["missed"])

    # Without products there is nothing to try.
    shared = added_up(histories.mapInArrow(try_choices, "missed array<long>"), "missed").reshape(2, -1) if len(totals) else None

    def foretell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.concatenate([forecasts(_arrays(batch)[:, p], totals[p], s) for p, s in zip(pasts, shared)], 1)
                columns = [batch.column("product_number"), batch.column("units"), pa.array(list(found), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["product_number", "units", "found"])

    foretold = histories.mapInArrow(foretell, "product_number string, units array<long>, found array<double>")
    rows = foretold.select("product_number", "units", F.posexplode("found").alias("at", "forecast_units"))
    return rows.select(
        "product_number",
        F.add_months(F.lit(f"{years[0]}-01-01").cast("date"), F.col("at")).alias("month_start"),
        F.get("units", F.col("at") + PAST).alias("actual_units"),
        "forecast_units",
    )


def slow_moving_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every product, sold or not, with the months it was on sale and those in which nobody bought it.

    The history runs from the month of the first order to that of the last; a product is on sale from the
    month its first version starts, or all the time if no start is known. Undated lines count as lines only.
    """
    month = _month("sls_order_dt")
    sold = sales.filter(F.col("sls_prd_key").isNotNull()).groupBy(join_key("sls_prd_key").alias("product_number"))
    sold = sold.agg(F.collect_set(month).alias("months"), F.max("sls_order_dt").alias("last_order_date"), F.count("*").alias("order_lines"))
    listed = products.filter(F.col("prd_key").isNotNull()).groupBy(join_key("prd_key").alias("product_number"))
    listed = listed.agg(F.min("prd_start_dt").alias("first_start"))
    # Two numbers, looked up by every row.
    history = sales.agg(F.min(month).alias("start"), F.max(month).alias("end"))
    start, end = history.select("start").scalar(), history.select("end").scalar()
    since = F.greatest(_month("first_start"), start)
    rows = listed.join(sold, "product_number", "left").withColumn("since", since).withColumn("on_sale", F.greatest(end - F.col("since") + 1, F.lit(0)))
    selling = F.size(F.filter(F.coalesce("months", F.array().cast("array<int>")), lambda m: m >= F.col("since")))
    return rows.select(
        "product_number",
        "first_start",
        F.coalesce("on_sale", F.lit(0)).cast("int").alias("months_on_sale"),
        F.coalesce(F.col("on_sale") - selling, F.lit(0)).cast("int").alias("months_without_sale"),
        "last_order_date",
        F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
    )


SLOW_MOVING_PRODUCTS_SQL = f"""
WITH sales AS (
    SELECT upper(rtrim(sls_prd_key)) AS p, sls_order_dt AS d, year(sls_order_dt) * 12 + month(sls_order_dt) AS m FROM ({SILVER_SALES_SQL}) s
), listed AS (
    SELECT upper(rtrim(prd_key)) AS p, min(prd_start_dt) AS first_start FROM ({SILVER_PRODUCTS_SQL}) v WHERE prd_key IS NOT NULL GROUP BY 1
), on_sale AS (
    SELECT p, first_start, t.m FROM listed
    LEFT JOIN (SELECT unnest(range((SELECT min(m) FROM sales), (SELECT max(m) FROM sales) + 1)) AS m) t
      ON first_start IS NULL OR t.m >= year(first_start) * 12 + month(first_start)
)
SELECT o.p AS product_number, o.first_start, CAST(count(o.m) AS INTEGER) AS months_on_sale,
       CAST(count(o.m) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.p = o.p AND s.m = o.m)) AS INTEGER) AS months_without_sale,
       (SELECT max(d) FROM sales s WHERE s.p = o.p) AS last_order_date, (SELECT count(*) FROM sales s WHERE s.p = o.p) AS order_lines
FROM on_sale o GROUP BY o.p, o.first_start
"""
