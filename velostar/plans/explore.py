"""Exploration of the star: dimensions, date ranges, headline measures, magnitudes and rankings.

Measures over the fact are aggregated on the fact's own keys first (one partial aggregation, no
shuffle of fact rows for a join) and only then joined to the dimension attributes they are reported
by; the joined input is at most one row per dimension key. Queries on one dimension alone take its rows,
which need no surrogate keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar import AS_OF
from velostar.functions import format_n, format_n0, int_avg, years_between_calendar
from velostar.operators import Keyed, lookup_join, magnitude, rank_n
from velostar.plans.gold import Star, over_star


def attach(per_key: DataFrame, dim: Keyed, key: str, columns: list[str]) -> DataFrame:
    """Left-join dimension attributes onto rows that hold at most one row per surrogate `key`."""
    d = dim.df.select(F.col(key).alias("_dim_key"), *columns)
    return lookup_join(per_key, d, key, "_dim_key", dim_rows=dim.rows, spread_hot_keys=False).drop("_dim_key")


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Countries of the customer dimension, as stored; NULL for customers without a location."""
    return customers.select("country").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct category, subcategory and product name, sorted with NULLs first."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def customer_age_range(customers: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Ages of the oldest and youngest customer, counting calendar years only."""
    return customers.agg(
        years_between_calendar(F.min("birthdate"), F.lit(as_of)).alias("oldest_age"),
        years_between_calendar(F.max("birthdate"), F.lit(as_of)).alias("youngest_age"),
    )


def order_date_range(sales: DataFrame) -> DataFrame:
    """First and last order date of the cleansed sales and the calendar years between them."""
    return sales.agg(F.min("sls_order_dt").alias("first_order"), F.max("sls_order_dt").alias("last_order")).select(
        "first_order", "last_order", years_between_calendar("first_order", "last_order").alias("span_years")
    )


def _fact_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.sum(F.col("sales_amount").cast("long")).alias("total_sales"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        int_avg("price").alias("avg_price"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def sales_totals(star: Star) -> DataFrame:
    """Total sales, quantity, integer average price and distinct orders, as numbers and text."""
    return _fact_totals(star.sales_by()).select(
        "total_sales",
        "total_quantity",
        "avg_price",
        "total_orders",
        format_n("total_sales").alias("total_sales_text"),
        format_n("total_quantity").alias("total_quantity_text"),
        format_n("avg_price").alias("avg_price_text"),
        format_n0("total_orders").alias("total_orders_text"),
    )


def entity_counts(star: Star) -> DataFrame:
    """Rows of both dimensions (known exactly from their numbering) and customers who ordered."""
    ordered = star.sales_by("customer_key").agg(F.count_distinct("customer_key").alias("customers_ordered"))
    return ordered.select(
        F.lit(star.products.rows).cast("long").alias("total_products"),
        F.lit(star.customers.rows).cast("long").alias("total_customers"),
        "customers_ordered",
        format_n0(F.lit(star.products.rows).cast("long")).alias("total_products_text"),
        format_n0(F.lit(star.customers.rows).cast("long")).alias("total_customers_text"),
    )


def kpi_summary(star: Star) -> DataFrame:
    """Six headline measures as a name/value list, from one pass over the fact."""
    totals = _fact_totals(star.sales_by())
    pairs = [
        ("Total Sales", format_n("total_sales")),
        ("Total quantity", format_n0("total_quantity")),
        ("Average Selling price", format_n("avg_price")),
        ("Total Orders", format_n0("total_orders")),
        ("Total Products", format_n0(F.lit(star.products.rows).cast("long"))),
        ("Total Customers", format_n0(F.lit(star.customers.rows).cast("long"))),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("measure_name"), v.alias("measure_value")) for n, v in pairs])
    return totals.select(F.inline(rows))


def customers_by_country(customers: DataFrame) -> DataFrame:
    return magnitude(customers, "country", F.count(F.lit(1)), "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return magnitude(customers, "gender", F.count(F.lit(1)), "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    return magnitude(products, "category", F.count(F.lit(1)), "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    return magnitude(products, "category", int_avg("cost"), "avg_cost")


def _revenue_per_product(star: Star) -> DataFrame:
    return star.totals_by("product_key", revenue=F.sum(F.col("sales_amount").cast("long")))


def revenue_by_category(star: Star) -> DataFrame:
    """Sales per category; unmatched lines and products without category form the NULL group."""
    with_category = attach(_revenue_per_product(star), star.products, "product_key", ["category"])
    return magnitude(with_category, "category", F.sum("revenue"), "revenue")


def revenue_by_customer(star: Star) -> DataFrame:
    """Sales per customer key with names, NULL sales counted as 0; one NULL-key row for unmatched."""
    per_customer = star.sales_by("customer_key").groupBy("customer_key").agg(
        F.sum(F.coalesce(F.col("sales_amount").cast("long"), F.lit(0))).alias("revenue")
    )
    named = attach(per_customer, star.customers, "customer_key", ["first_name", "last_name"])
    return named.select("customer_key", "first_name", "last_name", "revenue").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def quantity_by_country(star: Star) -> DataFrame:
    """Units per customer country, NULL quantity counted as 0; unmatched lines in the NULL group."""
    per_customer = star.sales_by("customer_key").groupBy("customer_key").agg(
        F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0))).alias("quantity")
    )
    with_country = attach(per_customer, star.customers, "customer_key", ["country"])
    return magnitude(with_country, "country", F.sum("quantity"), "quantity")


def _revenue_by_name(star: Star) -> DataFrame:
    named = attach(_revenue_per_product(star), star.products, "product_key", ["product_name"])
    return named.groupBy("product_name").agg(F.sum("revenue").alias("revenue"))


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The `n` product names with the highest revenue; NULL revenue ranks below every number."""
    ranked = rank_n(
        _revenue_by_name(star),
        [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()],
        n,
        "revenue_rank",
    )
    return ranked.select("revenue_rank", "product_name", "revenue")


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """The `n` product names with the lowest revenue; a NULL revenue counts as lowest."""
    ranked = rank_n(
        _revenue_by_name(star),
        [F.col("revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
        n,
        "revenue_rank",
    )
    return ranked.select("revenue_rank", "product_name", "revenue")


# Reference SQL over the star (see gold.over_star).
DISTINCT_COUNTRIES_SQL = over_star("SELECT DISTINCT country FROM dim_customers")

PRODUCT_HIERARCHY_SQL = over_star(
    "SELECT DISTINCT category, subcategory, product_name FROM dim_products "
    "ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST"
)

CUSTOMER_AGE_RANGE_SQL = over_star(
    "SELECT CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age, "
    "CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age FROM dim_customers"
)

ORDER_DATE_RANGE_SQL = over_star(
    "SELECT min(order_date) AS first_order, max(order_date) AS last_order, "
    "CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS span_years FROM fact_sales"
)

SALES_TOTALS_SQL = over_star(
    """
SELECT total_sales, total_quantity, avg_price, total_orders,
       format('{:,.2f}', CAST(total_sales AS DOUBLE)) AS total_sales_text,
       format('{:,.2f}', CAST(total_quantity AS DOUBLE)) AS total_quantity_text,
       format('{:,.2f}', CAST(avg_price AS DOUBLE)) AS avg_price_text,
       format('{:,}', total_orders) AS total_orders_text
FROM (
    SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(CAST(sum(price) AS BIGINT) // nullif(count(price), 0) AS BIGINT) AS avg_price,
           CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders
    FROM fact_sales
) t
"""
)

ENTITY_COUNTS_SQL = over_star(
    """
SELECT p.n AS total_products, c.n AS total_customers, f.n AS customers_ordered,
       format('{:,}', p.n) AS total_products_text, format('{:,}', c.n) AS total_customers_text
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM dim_products) p,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM dim_customers) c,
     (SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS n FROM fact_sales) f
"""
)

KPI_SUMMARY_SQL = over_star(
    """
SELECT 'Total Sales' AS measure_name, format('{:,.2f}', CAST(sum(sales_amount) AS DOUBLE)) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total quantity', format('{:,}', CAST(sum(quantity) AS BIGINT)) FROM fact_sales
UNION ALL SELECT 'Average Selling price', format('{:,.2f}', CAST(CAST(sum(price) AS BIGINT) // nullif(count(price), 0) AS DOUBLE)) FROM fact_sales
UNION ALL SELECT 'Total Orders', format('{:,}', count(DISTINCT order_number)) FROM fact_sales
UNION ALL SELECT 'Total Products', format('{:,}', count(*)) FROM dim_products
UNION ALL SELECT 'Total Customers', format('{:,}', count(*)) FROM dim_customers
"""
)

CUSTOMERS_BY_COUNTRY_SQL = over_star(
    "SELECT country, CAST(count(*) AS BIGINT) AS total_customers FROM dim_customers GROUP BY country "
    "ORDER BY total_customers DESC"
)

CUSTOMERS_BY_GENDER_SQL = over_star(
    "SELECT gender, CAST(count(*) AS BIGINT) AS total_customers FROM dim_customers GROUP BY gender "
    "ORDER BY total_customers DESC"
)

PRODUCTS_BY_CATEGORY_SQL = over_star(
    "SELECT category, CAST(count(*) AS BIGINT) AS total_products FROM dim_products GROUP BY category "
    "ORDER BY total_products DESC"
)

AVG_COST_BY_CATEGORY_SQL = over_star(
    "SELECT category, CAST(CAST(sum(cost) AS BIGINT) // nullif(count(cost), 0) AS BIGINT) AS avg_cost "
    "FROM dim_products GROUP BY category ORDER BY avg_cost DESC"
)

REVENUE_BY_CATEGORY_SQL = over_star(
    "SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue FROM fact_sales f "
    "LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.category ORDER BY revenue DESC NULLS LAST"
)

REVENUE_BY_CUSTOMER_SQL = over_star(
    "SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(coalesce(f.sales_amount, 0)) AS BIGINT) AS revenue "
    "FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key "
    "GROUP BY f.customer_key, c.first_name, c.last_name ORDER BY revenue DESC"
)

QUANTITY_BY_COUNTRY_SQL = over_star(
    "SELECT c.country, CAST(sum(coalesce(f.quantity, 0)) AS BIGINT) AS quantity FROM fact_sales f "
    "LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.country ORDER BY quantity DESC"
)

_REVENUE_BY_NAME = (
    "SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS revenue FROM fact_sales f "
    "LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.product_name"
)

TOP_PRODUCTS_SQL = over_star(
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER) "
    "AS revenue_rank, product_name, revenue FROM (" + _REVENUE_BY_NAME + ") t "
    "ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5"
)

BOTTOM_PRODUCTS_SQL = over_star(
    "SELECT CAST(row_number() OVER (ORDER BY revenue ASC NULLS FIRST, product_name ASC NULLS FIRST) AS INTEGER) "
    "AS revenue_rank, product_name, revenue FROM (" + _REVENUE_BY_NAME + ") t "
    "ORDER BY revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5"
)
