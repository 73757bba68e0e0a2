"""Checks of the cleansed tables and the star after a load.

The checks of `velostar.plans.quality` look at raw tables before cleansing. These look at what cleansing
leaves and joins add: values that still break a rule, and business keys that match several rows of a
dimension, by which the sales fact counts revenue more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions.text import join_key
from velostar.plans.gold import over_star
from velostar.plans.silver import Silver


def _key_check(check_id: str, rows: DataFrame, key: Column) -> DataFrame:
    """Rows whose key is NULL or repeated; a repeated value fails with every row that has it."""
    per_key = rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return _checked(per_key, F.sum("n"), {check_id: F.sum(F.when(F.col("key").isNull() | (F.col("n") > 1), F.col("n")))})


def _row_checks(rows: DataFrame, failing: dict[str, Column]) -> DataFrame:
    """Rows that meet the condition of each check, all counted in one pass; an unknown condition does not fail."""
    return _checked(rows, F.count(F.lit(1)), {name: F.count_if(condition) for name, condition in failing.items()})


def _checked(rows: DataFrame, total: Column, violations: dict[str, Column]) -> DataFrame:
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    counts = rows.agg(whole(total).alias("rows_checked"), *[whole(c).alias(f"v{i}") for i, c in enumerate(violations.values())])
    each = [F.struct(F.lit(name).alias("check_id"), F.col(f"v{i}").alias("violations")) for i, name in enumerate(violations)]
    return counts.select("rows_checked", F.inline(F.array(*each))).select("check_id", "rows_checked", "violations")


def _padded(column: str) -> Column:
    return F.col(column).startswith(" ") | F.col(column).endswith(" ")


def warehouse_quality_checks(silver: Silver, customers: DataFrame, products: DataFrame) -> DataFrame:
    """`rows_checked` and `violations` of each check of the silver tables and of the rows of both dimensions."""
    sales, quantity, price = (F.col(c).cast("long") for c in ("sls_sales", "sls_quantity", "sls_price"))
    not_positive = [c.isNull() | (c <= 0) for c in (sales, quantity, price)]
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    checks = [
        _key_check("silver_customers.id", silver.crm_cust_info, F.col("cst_id")),
        _row_checks(silver.crm_cust_info, {"silver_customers.name": _either(_padded("cst_firstname"), _padded("cst_lastname"))}),
        _key_check("silver_products.id", silver.crm_prd_info, F.col("prd_id")),
        _row_checks(
            silver.crm_prd_info,
            {
                "silver_products.cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
                "silver_products.dates": F.col("prd_start_dt") > F.col("prd_end_dt"),
            },
        ),
        _row_checks(
            silver.crm_sales_details,
            {
                "silver_sales.dates": _either(order > ship, ship > due),
                "silver_sales.amounts": _either(*not_positive, sales != quantity * price),
            },
        ),
        _key_check("silver_demographics.cid", silver.erp_cust_az12, join_key("cid")),
        _key_check("silver_locations.cid", silver.erp_loc_a101, join_key("cid")),
        _key_check("silver_categories.id", silver.erp_px_cat_g1v2, join_key("id")),
        _key_check("dim_customers.customer_id", customers, F.col("customer_id")),
        _key_check("dim_products.product_number", products, join_key("product_number")),
    ]
    return reduce(DataFrame.unionByName, checks)


def _either(*conditions: Column) -> Column:
    """True if any condition is true, also where others are unknown."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def duplicated_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Business keys with several rows in a dimension and at least one sales line.

    `extra_amount` is what the key alone adds to total revenue when lines are joined to the dimension.
    """

    def of(dimension: str, rows: DataFrame, key: Column, sold: Column) -> DataFrame:
        repeated = rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("dimension_rows"))
        repeated = repeated.filter("key IS NOT NULL AND dimension_rows > 1")
        lines = sales.groupBy(sold.alias("key")).agg(
            F.count(F.lit(1)).alias("sales_lines"), F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("sales_amount")
        )
        return lines.join(repeated, "key").select(
            F.lit(dimension).alias("dimension"),
            F.col("key").cast("string").alias("business_key"),
            "dimension_rows",
            "sales_lines",
            "sales_amount",
            ((F.col("dimension_rows") - 1) * F.col("sales_amount")).alias("extra_amount"),
        )

    by_product = of("product", products, join_key("product_number"), join_key("sls_prd_key"))
    return by_product.unionByName(of("customer", customers, F.col("customer_id"), F.col("sls_cust_id")))


def _duplicated_sql(dimension: str, table: str, key: str, sold: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, CAST(k AS VARCHAR) AS business_key, d.n AS dimension_rows, s.n AS sales_lines,
       CAST(s.amount AS BIGINT) AS sales_amount, CAST((d.n - 1) * s.amount AS BIGINT) AS extra_amount
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT {sold} AS k, count(*) AS n, coalesce(sum(sls_sales), 0) AS amount FROM silver_sales GROUP BY 1) s USING (k)"""


DUPLICATED_SALES_SQL = over_star(
    _duplicated_sql("product", "dim_products", "upper(rtrim(product_number, ' '))", "upper(rtrim(sls_prd_key, ' '))")
    + " UNION ALL "
    + _duplicated_sql("customer", "dim_customers", "customer_id", "sls_cust_id")
)
