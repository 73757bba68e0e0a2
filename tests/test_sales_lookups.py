"""The sales fact with only some of its surrogate keys: the same rows, without a shuffle of all sales."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from velostar.operators import Keyed
from velostar.plans import explore, trends
from velostar.plans.gold import Star, fact_sales

LINES = [("O1", "P1", 1, 10), ("O1", "P2 ", 2, 20), ("O2", "p1", 2, 30), ("O3", None, 1, 40), ("O4", "P3", None, 50), ("O5", "P9", 9, 60)]


@pytest.fixture(scope="module")
def star(spark):
    """Customer 2 and product P1 have two rows each in their dimensions."""
    lines = spark.createDataFrame(LINES, "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_sales int")
    days = {c: F.lit("2024-03-05").cast("date") for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")}
    lines = lines.withColumns({**days, "sls_quantity": F.lit(1), "sls_price": F.col("sls_sales")})
    customers = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None), (5, None)], "customer_key long, customer_id long")
    products = [(1, "P1", "a"), (2, "P1", "b"), (3, "P2", "c"), (4, "P3", "d")]
    products = spark.createDataFrame(products, "product_key long, product_number string, product_name string")
    dimensions = Keyed(customers, 5), Keyed(products, 4)
    return Star(*dimensions, fact_sales(lines, dimensions[1], dimensions[0]), lines)


@pytest.mark.parametrize("keys", [(), ("product_key",), ("customer_key",)])
def test_rows_do_not_depend_on_the_keys_looked_up(star, keys):
    columns = ["order_number", "sales_amount", *keys]
    some = star.sales_by(*keys)
    assert Counter(some.select(columns).collect()) == Counter(star.fact_sales.select(columns).collect())
    assert not {"product_key", "customer_key"} - set(keys) & set(some.columns)


def test_sales_are_not_shuffled_for_keys_that_a_result_does_not_need(spark, star):
    many = 10**9  # rows, too many to send to every task
    customers, products = Keyed(star.dim_customers, many), Keyed(star.dim_products, many)
    large = Star(customers, products, fact_sales(star.lines, products, customers), star.lines)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "_spread" not in plan(trends.running_sales_ytd(large)) + plan(trends.shipping_performance(large))
    assert "_spread" not in plan(explore.sales_totals(large)) + plan(explore.kpi_summary(large))
    assert plan(explore.top_products(large)).count("_dim_spread") < plan(large.sales).count("_dim_spread")
