"""Product prices over time: every version of a product number, and margins from the cost of the day.

The product dimension holds current versions only. These queries go back to the delivered versions:
one reviews how a product's cost and category changed, the other costs each order line with the
version that was valid when it was ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions import join_key, product_category_id, product_number
from velostar.operators import with_surrogate_key

VERSION_ORDER = ["prd_start_dt", "prd_id", "prd_cost", "prd_key", "prd_nm"]
"""Raw columns that put the versions of a product number in order, NULL first."""


def product_version_history(crm_prd_info: DataFrame) -> DataFrame:
    """Every version of each product number with its validity range, cost change and category move.

    Versions follow each other whatever their category prefix; identical raw rows count once, and
    rows without a key form one product. A version ends the day before the next one starts.

    All versions are numbered in one global order, so a version finds its neighbours by an equi-join
    on a unique number, and a product with very many versions is spread over partitions.
    """
    order = [product_number("prd_key").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in VERSION_ORDER]]
    versions = with_surrogate_key(crm_prd_info.distinct(), "_seq", order).df.select(
        "_seq",
        product_number("prd_key").alias("product_number"),
        F.col("prd_id").cast("long").alias("product_id"),
        product_category_id("prd_key").alias("category_id"),
        F.col("prd_nm").alias("product_name"),
        F.coalesce("prd_cost", F.lit(0)).cast("int").alias("cost"),
        F.to_date("prd_start_dt").alias("start_date"),
    )
    firsts = versions.groupBy(F.col("product_number").alias("_number")).agg(F.min("_seq").alias("_first"))
    before = versions.select(
        (F.col("_seq") + 1).alias("_seq"), F.col("cost").alias("_cost_before"), F.col("category_id").alias("_category_before")
    )
    after = versions.select(
        (F.col("_seq") - 1).alias("_seq"), F.col("product_number").alias("_number_after"), F.col("start_date").alias("_start_after")
    )
    linked = versions.join(before, "_seq", "left").join(after, "_seq", "left")
    linked = linked.join(firsts, F.col("product_number").eqNullSafe(F.col("_number")))
    later, last = F.col("_seq") > F.col("_first"), ~F.col("product_number").eqNullSafe(F.col("_number_after"))
    # Past the end of the table there is no next version, which a NULL product number would otherwise equal.
    last = last | F.col("_start_after").isNull()
    return linked.select(
        "product_number",
        (F.col("_seq") - F.col("_first") + 1).cast("int").alias("version"),
        "product_id",
        "category_id",
        "product_name",
        "cost",
        "start_date",
        F.when(~last, F.date_sub("_start_after", 1)).alias("end_date"),
        F.when(later, F.col("_cost_before")).alias("previous_cost"),
        F.when(later, F.col("cost").cast("long") - F.col("_cost_before")).alias("cost_change"),
        (later & ~F.col("category_id").eqNullSafe(F.col("_category_before"))).alias("category_moved"),
    )


def _total(measure: Column) -> Column:
    return F.coalesce(F.sum(measure), F.lit(0)).cast("long")


def monthly_category_margin(sales: DataFrame, crm_prd_info: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, cost and margin per month and category, from the product cost valid on the order date.

    `sales` and `categories` are silver tables, `crm_prd_info` holds the raw product versions. Lines
    ordered before a product's first version, of unknown products or without an amount or quantity
    have no cost; their revenue is reported apart. Undated lines belong to no month.

    Lines are summed per product and day before they meet the versions, so a best seller costs as
    many joined rows as it has days.
    """
    versions = crm_prd_info.select(
        join_key(product_number("prd_key")).alias("_number"),
        F.to_date("prd_start_dt").alias("_start"),
        F.struct(*VERSION_ORDER).alias("_order"),
        F.struct(
            join_key(product_category_id("prd_key")).alias("category_id"), F.coalesce("prd_cost", F.lit(0)).alias("cost")
        ).alias("_version"),
    ).filter("_number IS NOT NULL AND _start IS NOT NULL")
    # One version per product and day is left, so the window's groups are bounded by the calendar.
    versions = versions.groupBy("_number", "_start").agg(F.max_by("_version", "_order").alias("_version"))
    versions = versions.withColumn("_next", F.lead("_start").over(Window.partitionBy("_number").orderBy("_start")))

    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (
        sales.filter("sls_order_dt IS NOT NULL")
        .groupBy(join_key("sls_prd_key").alias("_product"), F.col("sls_order_dt").alias("_day"))
        .agg(
            _total(F.when(complete, F.col("sls_sales").cast("long"))).alias("_sales"),
            _total(F.when(complete, F.col("sls_quantity").cast("long"))).alias("_quantity"),
            _total(F.when(~complete, F.col("sls_sales").cast("long"))).alias("_incomplete"),
        )
    )
    valid = (F.col("_product") == F.col("_number")) & (F.col("_day") >= F.col("_start"))
    costed = daily.join(versions, valid & (F.col("_next").isNull() | (F.col("_day") < F.col("_next"))), "left")
    names = categories.groupBy(join_key("id").alias("_id")).agg(F.min("cat").alias("category"))
    known = F.col("_version").isNotNull()
    months = (
        costed.join(names, F.col("_version.category_id") == F.col("_id"), "left")
        .groupBy(F.year("_day").cast("int").alias("order_year"), F.month("_day").cast("int").alias("order_month"), "category")
        .agg(
            _total(F.when(known, F.col("_sales"))).alias("revenue"),
            _total(F.when(known, F.col("_quantity") * F.col("_version.cost"))).alias("cost"),
            _total(F.col("_incomplete") + F.when(known, 0).otherwise(F.col("_sales"))).alias("uncosted_revenue"),
        )
    )
    margin = F.col("revenue") - F.col("cost")
    return months.select(
        "order_year",
        "order_month",
        "category",
        "revenue",
        "cost",
        margin.alias("margin"),
        F.when(F.col("revenue") != 0, 100 * margin / F.col("revenue")).alias("margin_pct"),
        "uncosted_revenue",
    )
