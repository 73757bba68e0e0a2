"""Sketch estimates against exact answers, and the shape of the physical plans.

The fact rows for the estimates are generated by Spark for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velostar.operators import Keyed
from velostar.plans import estimates, explore, jobs
from velostar.plans.gold import FACT_COLUMNS, Star
from velostar.sources.tables import read_extract_lines


def generated_star(spark) -> Star:
    # Month m (1..12) of 2024 has about m * 2000 distinct customers, month 1 also a tiny count.
    n = 160_000
    base = spark.range(0, n).select(
        F.lit("SO").alias("order_number"),
        F.lit(1).cast("long").alias("product_key"),
        (F.col("id") % (F.lit(2000) * (F.col("id") % 12 + 1))).alias("customer_key"),
        F.make_date(F.lit(2024), (F.col("id") % 12 + 1).cast("int"), F.lit(1)).alias("order_date"),
        F.lit(None).cast("date").alias("shipping_date"),
        F.lit(None).cast("date").alias("due_date"),
        ((F.col("id") * 7919) % 100003).cast("int").alias("sales_amount"),
        F.lit(1).alias("quantity"),
        F.lit(1).alias("price"),
    )
    small = spark.createDataFrame(
        [("SX", 1, k, dt.date(2023, 5, 1), None, None, 5, 1, 5) for k in list(range(40)) * 3] + [("SY", 1, None, dt.date(2023, 5, 2), None, None, 5, 1, 5)],
        base.schema,
    )
    fact = base.unionByName(small).select(*FACT_COLUMNS)
    empty = spark.createDataFrame([], "customer_key bigint")
    return Star(Keyed(empty, 0), Keyed(empty, 0), fact)


def test_distinct_customers_within_five_percent_and_exact_when_small(spark):
    star = generated_star(spark)
    exact = {
        (r[0], r[1]): r[2]
        for r in star.fact_sales.filter(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date"), F.month("order_date"))
        .agg(F.count_distinct("customer_key"))
        .collect()
    }
    approx = {(r.order_year, r.order_month): r.approx_customers for r in estimates.approx_monthly_customers(star).collect()}
    assert approx.keys() == exact.keys()
    assert approx[(2023, 5)] == 40
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, approx[k], v)
        if v < 100:
            assert approx[k] == v


def test_spend_percentiles_within_rank_error(spark):
    star = generated_star(spark)
    spend = sorted(
        r.spend
        for r in star.fact_sales.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("spend"))
        .collect()
    )
    n = len(spend)
    got = [(r.percentile, r.spend) for r in estimates.customer_spend_quantiles(star).collect()]
    assert [p for p, _ in got] == estimates.SPEND_PERCENTILES
    values = [v for _, v in got]
    assert values == sorted(values)
    for p, v in got:
        at_or_below = sum(1 for s in spend if s <= v)
        assert abs(at_or_below - p * n) <= 0.01 * n + 1, (p, v)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_on_the_jvm_and_broadcasts_small_dimensions(spark, small_dir):
    star = jobs.star_from(spark, small_dir)
    plan = plan_text(explore.revenue_by_category(star))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    # The scan gets the filter on the file name, and reads no other columns than the merge needs.
    kind = read_extract_lines(spark, small_dir).filter("file_name = 'source_crm/cust_info.csv'").select("line")
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,source_crm/cust_info.csv)]" in plan_text(kind)
    assert "PushedFilters: [GreaterThan(bdate,2025-06-30)]" in plan_text(jobs.dq_future_dates(spark, small_dir)).replace("IsNotNull(bdate), ", "")
    narrow = jobs.silver_categories(spark, small_dir).select("id")
    assert "ReadSchema: struct<id:string>" in plan_text(narrow)


def test_spend_percentile_steps_below_a_large_tie(spark):
    # 95 customers spend 1..95 each; 905 customers all spend exactly 500 (made-up sums).
    rows = [("SO", 1, k, dt.date(2024, 1, 1), None, None, k, 1, 1) for k in range(1, 96)]
    rows += [("SO", 1, 1000 + k, dt.date(2024, 1, 1), None, None, 500, 1, 1) for k in range(905)]
    fact = spark.createDataFrame(rows, "order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, due_date date, sales_amount int, quantity int, price int")
    empty = spark.createDataFrame([], "customer_key bigint")
    got = dict((r.percentile, r.spend) for r in estimates.customer_spend_quantiles(Star(Keyed(empty, 0), Keyed(empty, 0), fact)).collect())
    # At p = 0.1 the proposal is the tied 500 (1000 at or below it); 95 (95 at or below) is within 10 of 100.
    assert got[0.1] == 95
    assert got[0.01] == 10 and got[0.5] == 500


def test_latest_revision_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_text(jobs.silver_customers(spark, small_dir))
    # A partial per-key limit runs before the exchange, so a customer with many revisions sends one row per task.
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial != -1
    assert plan.rfind("Exchange hashpartitioning") < plan.rfind("Partial")
