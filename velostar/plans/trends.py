"""Trend and segmentation analytics over the star.

Windows here run over already aggregated rows (months, years per product name, categories, cost
bands), never over fact rows, so no window sees more than a few rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions import decimal_label, int_div, months_between_calendar, round_half_away_units
from velostar.plans.explore import attach
from velostar.plans.gold import Star, over_star


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def monthly_sales_trend(star: Star) -> DataFrame:
    """Revenue, distinct customers and units per calendar month of the order date."""
    return (
        _dated(star.sales_by("customer_key"))
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.sum(F.col("sales_amount").cast("long")).alias("revenue"),
            F.count_distinct("customer_key").alias("customers"),
            F.sum(F.col("quantity").cast("long")).alias("quantity"),
        )
        .orderBy("order_year", "order_month")
    )


def running_sales_ytd(star: Star) -> DataFrame:
    """Monthly revenue with a running total that restarts every January; empty months are absent."""
    monthly = (
        _dated(star.sales_by())
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
    )
    ytd = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select("month_start", "revenue", F.sum("revenue").over(ytd).alias("running_revenue")).orderBy(
        "month_start"
    )


def product_yearly_performance(star: Star) -> DataFrame:
    """Yearly revenue per product name against its integer average year and its previous selling year."""
    per_key = (
        _dated(star.sales_by("product_key"))
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
    )
    named = attach(per_key, star.products, "product_key", ["product_name"])
    yearly = named.groupBy("order_year", "product_name").agg(F.sum("revenue").alias("revenue"))
    whole = Window.partitionBy("product_name")
    ordered = Window.partitionBy("product_name").orderBy("order_year")
    avg_revenue = int_div(F.sum("revenue").over(whole), F.count("revenue").over(whole))
    out = yearly.select(
        "order_year",
        "product_name",
        "revenue",
        avg_revenue.alias("avg_revenue"),
        F.lag("revenue").over(ordered).alias("previous_revenue"),
    )
    diff_avg = F.col("revenue") - F.col("avg_revenue")
    diff_prev = F.col("revenue") - F.col("previous_revenue")
    return out.select(
        F.col("order_year").cast("int").alias("order_year"),
        "product_name",
        "revenue",
        "avg_revenue",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above avg").when(diff_avg < 0, "Below avg").otherwise("avg").alias("avg_status"),
        "previous_revenue",
        diff_prev.alias("diff_previous"),
        F.when(diff_prev > 0, "Increasing").when(diff_prev < 0, "Decreasing").otherwise("No Change").alias("trend_status"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_sales_share(star: Star) -> DataFrame:
    """Each category's revenue, the grand total and its share in percent to two decimals."""
    per_product = star.sales_by("product_key").groupBy("product_key").agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
    with_category = attach(per_product, star.products, "product_key", ["category"])
    per_category = with_category.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    # The grand total is a window over the per-category rows: one row per category, a tiny input.
    with_total = per_category.withColumn("total_revenue", F.sum("revenue").over(Window.partitionBy()))
    hundredths = round_half_away_units(F.col("revenue") * 100, F.col("total_revenue"), 2)
    return with_total.select(
        "category",
        "revenue",
        "total_revenue",
        (hundredths.cast("double") / 100.0).alias("share_pct"),
        decimal_label(hundredths, "%").alias("share_label"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


def cost_segment(cost) -> F.Column:
    """0-750 LOW, over 750 up to 1500 MEDIUM, over 1500 HIGH; negative or NULL cost has none."""
    c = F.col(cost) if isinstance(cost, str) else cost
    return F.when(c < 0, None).when(c <= 750, "LOW").when(c <= 1500, "MEDIUM").when(c > 1500, "HIGH")


def product_cost_segments(products: DataFrame) -> DataFrame:
    """Every current product with its cost band and the number of named products in that band.

    The band counts are a grouped aggregate (at most four rows) joined back by broadcast with a
    null-safe key, instead of a window with only four partitions.
    """
    rows = products.select("product_name", "cost", cost_segment("cost").alias("segment"))
    counts = rows.groupBy("segment").agg(F.count("product_name").alias("products_in_segment"))
    counts = counts.select(F.col("segment").alias("_band"), "products_in_segment")
    joined = rows.join(F.broadcast(counts), rows["segment"].eqNullSafe(counts["_band"]), "left")
    return joined.select("product_name", "cost", "segment", "products_in_segment").orderBy(
        F.col("cost").asc_nulls_first(), F.col("product_name").asc_nulls_first()
    )


def spending_segment(lifespan, spending, new_label: str) -> F.Column:
    """VIP: 12+ months and spending over 5000; Regular: 12+ months otherwise; else `new_label`."""
    life = F.col(lifespan) if isinstance(lifespan, str) else lifespan
    spend = F.col(spending) if isinstance(spending, str) else spending
    return (
        F.when((life >= 12) & (spend > 5000), "VIP").when((life >= 12) & (spend <= 5000), "Regular").otherwise(new_label)
    )


def customer_segment_counts(star: Star) -> DataFrame:
    """Customers per spending segment over all fact rows; the NULL customer group adds 0."""
    per_customer = star.sales_by("customer_key").groupBy("customer_key").agg(
        F.sum(F.col("sales_amount").cast("long")).alias("spending"),
        months_between_calendar(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    segmented = per_customer.select("customer_key", spending_segment("lifespan", "spending", "NEW").alias("customer_segment"))
    return (
        segmented.groupBy("customer_segment")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "customer_segment")
    )


def customer_cohorts(star: Star) -> DataFrame:
    """Customers and revenue by month of first order (cohort) and calendar months since then.

    The dated fact is aggregated per (customer, month) first, so the window that finds each
    customer's first month sees at most one row per active month of that customer, however many
    lines a customer has. Unmatched lines (NULL customer) belong to no cohort.
    """
    per_month = (
        star.sales_by("customer_key").filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .groupBy("customer_key", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
    )
    with_cohort = per_month.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_key")))
    return (
        with_cohort.groupBy("cohort_month", months_between_calendar("cohort_month", "order_month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
        .orderBy("cohort_month", "months_since")
    )


def revenue_by_country_month(star: Star) -> DataFrame:
    """Monthly revenue per customer country with a running total that restarts every January.

    The dated fact is aggregated per (customer, month) before the country is attached, so the join
    sees at most one row per customer and month; unmatched lines fall in the NULL country.
    """
    per_customer = (
        _dated(star.sales_by("customer_key"))
        .groupBy("customer_key", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("revenue"))
    )
    with_country = attach(per_customer, star.customers, "customer_key", ["country"])
    monthly = with_country.groupBy("country", "month_start").agg(F.sum("revenue").alias("revenue"))
    ytd = Window.partitionBy("country", F.year("month_start")).orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select("country", "month_start", "revenue", F.sum("revenue").over(ytd).alias("running_revenue")).orderBy(
        F.col("country").asc_nulls_first(), "month_start"
    )


def shipping_performance(star: Star) -> DataFrame:
    """Per order month: lines with a ship date, integer average days to ship, late and impossible shipments.

    A shipment is late when it ships after its due date and impossible when it ships before the
    order date; lines without a ship date count only in `lines`.
    """
    fact = _dated(star.sales_by())
    shipped = F.col("shipping_date").isNotNull()
    days = F.datediff("shipping_date", "order_date")
    return (
        fact.groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(shipped, 1)).alias("shipped_lines"),
            int_div(F.sum(F.when(shipped, days.cast("long"))), F.count(F.when(shipped, 1))).alias("avg_days_to_ship"),
            F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1)).alias("late_lines"),
            F.count(F.when(F.col("shipping_date") < F.col("order_date"), 1)).alias("shipped_before_order"),
        )
        .orderBy("month_start")
    )


# Reference SQL over the star (see gold.over_star).
MONTHLY_SALES_TREND_SQL = over_star(
    """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
)

RUNNING_SALES_YTD_SQL = over_star(
    """
SELECT month_start, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start) AS BIGINT) AS running_revenue
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(sum(sales_amount) AS BIGINT) AS revenue
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
) m ORDER BY month_start
"""
)

PRODUCT_YEARLY_PERFORMANCE_SQL = over_star(
    """
SELECT order_year, product_name, revenue, avg_revenue, revenue - avg_revenue AS diff_avg,
       CASE WHEN revenue - avg_revenue > 0 THEN 'Above avg' WHEN revenue - avg_revenue < 0 THEN 'Below avg'
            ELSE 'avg' END AS avg_status,
       previous_revenue, revenue - previous_revenue AS diff_previous,
       CASE WHEN revenue - previous_revenue > 0 THEN 'Increasing' WHEN revenue - previous_revenue < 0 THEN 'Decreasing'
            ELSE 'No Change' END AS trend_status
FROM (
    SELECT order_year, product_name, revenue,
           CAST(sum(revenue) OVER (PARTITION BY product_name) // nullif(count(revenue) OVER (PARTITION BY product_name), 0)
                AS BIGINT) AS avg_revenue,
           lag(revenue) OVER (PARTITION BY product_name ORDER BY order_year) AS previous_revenue
    FROM (
        SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
               CAST(sum(f.sales_amount) AS BIGINT) AS revenue
        FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
        WHERE f.order_date IS NOT NULL
        GROUP BY 1, 2
    ) y
) t
"""
)

CATEGORY_SALES_SHARE_SQL = over_star(
    """
SELECT category, revenue, total_revenue,
       CAST(h AS DOUBLE) / 100 AS share_pct,
       CASE WHEN h IS NULL THEN '%'
            ELSE (CASE WHEN h < 0 THEN '-' ELSE '' END) || CAST(abs(h) // 100 AS VARCHAR)
                 || CASE WHEN abs(h) % 100 = 0 THEN ''
                         WHEN abs(h) % 10 = 0 THEN '.' || CAST((abs(h) % 100) // 10 AS VARCHAR)
                         ELSE '.' || lpad(CAST(abs(h) % 100 AS VARCHAR), 2, '0') END || '%' END AS share_label
FROM (
    SELECT category, revenue, total_revenue,
           CASE WHEN total_revenue <> 0 THEN
               (CASE WHEN (revenue * 10000 < 0) <> (total_revenue < 0) THEN -1 ELSE 1 END)
               * ((2 * abs(CAST(revenue AS HUGEINT) * 10000) + abs(total_revenue)) // (2 * abs(CAST(total_revenue AS HUGEINT))))
           END AS h
    FROM (
        SELECT category, revenue, CAST(sum(revenue) OVER () AS BIGINT) AS total_revenue
        FROM (
            SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
            FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
            GROUP BY p.category
        ) c
    ) t
) s
ORDER BY revenue DESC NULLS LAST
"""
)

PRODUCT_COST_SEGMENTS_SQL = over_star(
    """
SELECT product_name, cost, segment, CAST(count(product_name) OVER (PARTITION BY segment) AS BIGINT) AS products_in_segment
FROM (
    SELECT product_name, cost,
           CASE WHEN cost < 0 THEN NULL WHEN cost <= 750 THEN 'LOW' WHEN cost <= 1500 THEN 'MEDIUM'
                WHEN cost > 1500 THEN 'HIGH' END AS segment
    FROM dim_products
) t ORDER BY cost
"""
)

CUSTOMER_SEGMENT_COUNTS_SQL = over_star(
    """
SELECT customer_segment, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM (
    SELECT customer_key,
           CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular' ELSE 'NEW' END AS customer_segment
    FROM (
        SELECT customer_key, sum(sales_amount) AS spending,
               12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date))
                   AS lifespan
        FROM fact_sales GROUP BY customer_key
    ) c
) s GROUP BY customer_segment ORDER BY total_customers DESC
"""
)

CUSTOMER_COHORTS_SQL = over_star(
    """
SELECT cohort_month, CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) AS INTEGER)
           AS months_since,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(revenue) AS BIGINT) AS revenue
FROM (
    SELECT customer_key, order_month, revenue, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
    FROM (
        SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales_amount) AS revenue
        FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
        GROUP BY 1, 2
    ) m
) c
GROUP BY 1, 2
ORDER BY 1, 2
"""
)

REVENUE_BY_COUNTRY_MONTH_SQL = over_star(
    """
SELECT country, month_start, revenue,
       CAST(sum(revenue) OVER (PARTITION BY country, year(month_start) ORDER BY month_start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM (
    SELECT c.country, CAST(date_trunc('month', f.order_date) AS DATE) AS month_start,
           CAST(sum(f.sales_amount) AS BIGINT) AS revenue
    FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
) m
ORDER BY country NULLS FIRST, month_start
"""
)

SHIPPING_PERFORMANCE_SQL = over_star(
    """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(shipping_date) AS BIGINT) AS shipped_lines,
       CAST(sum(date_diff('day', order_date, shipping_date)) // nullif(count(shipping_date), 0) AS BIGINT) AS avg_days_to_ship,
       CAST(count(*) FILTER (WHERE shipping_date > due_date) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE shipping_date < order_date) AS BIGINT) AS shipped_before_order
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
)
