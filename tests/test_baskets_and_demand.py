"""Products bought together, demand forecasts and slow movers, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from velostar.plans import baskets, demand, jobs

from conftest import as_bag

SALES = "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_quantity int"
VERSIONS = "prd_key string, prd_start_dt date"


@pytest.mark.parametrize("block_size", [200, 7])
def test_every_pair_is_counted(spark, block_size):
    rng = random.Random(1)
    rows = [(f"o{rng.randrange(80)}", rng.choice([f"p{rng.randrange(15)}", f"P{rng.randrange(15)} ", None])) for _ in range(300)]
    rows += [("large", f"q{i}") for i in range(150)] + [(None, "p1"), (None, "p2"), ("O1", "p1")]
    orders: dict[str, set] = {}
    for order, product in rows:
        if order is not None and product is not None:
            orders.setdefault(order, set()).add(product.rstrip(" ").upper())
    alone = Counter(p for of in orders.values() for p in of)
    want = Counter(pair for of in orders.values() for pair in combinations(sorted(of), 2))
    sales = spark.createDataFrame([(o, p, None, 1) for o, p in rows], SALES)
    got = baskets.products_bought_together(sales, block_size).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == want and len(got) == len(want)
    for r in got:
        assert (r.orders_a, r.orders_b) == (alone[r.product_a], alone[r.product_b])
        assert r.lift == pytest.approx(r.orders_together * len(orders) / (r.orders_a * r.orders_b))


def test_sales_are_read_and_moved_once_for_pairs_and_counts(spark):
    rows = [("o1", "a"), ("o1", "B "), ("o1", "b"), ("o2", "A"), ("o3", "b"), ("o3", ""), ("no product", None), (None, "a")]
    sales = spark.createDataFrame([(o, p, None, 1) for o, p in rows], SALES)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Without adaptive planning the plan shows before it runs which steps are shared.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = baskets.products_bought_together(sales)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        got = pairs.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Scan ExistingRDD") == 1
    assert as_bag(got) == as_bag([("A", "B", 1, 2, 2, 3 / 4), ("", "B", 1, 1, 2, 3 / 2)])


@pytest.mark.parametrize("name, sql", [("products_bought_together", baskets.PRODUCTS_BOUGHT_TOGETHER_SQL), ("slow_moving_products", demand.SLOW_MOVING_PRODUCTS_SQL)])
def test_matches_reference_sql(spark, duck, small_dir, name, sql):
    assert as_bag(getattr(jobs, name)(spark, small_dir).collect()) == as_bag(duck.execute(sql).fetchall())


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(2)
    rows = []
    for p in range(30):
        for year in range(2019, 2025):
            for month in range(1, 13):
                rows += [("o", f"p{p} ", date(year, month, rng.randint(1, 28)), rng.choice([1, 1, 2, 9, None])) for _ in range(rng.randrange(p % 5 + year - 2017))]
    return rows + [("o", "P0", None, 1000), ("o", "new", date(2024, 3, 1), 5), ("o", "unlisted", date(2020, 3, 1), 5)]


def test_forecasts_beat_last_year_and_ignore_later_lines(spark, history):
    versions = spark.createDataFrame([(f"P{p}", None) for p in range(30)] + [("P1 ", None), ("NEW", None), (None, None)], VERSIONS)
    forecast = lambda rows: {(r.product_number, r.month_start): r for r in demand.product_demand_forecast(spark.createDataFrame(rows, SALES), versions, 2024).collect()}
    got = forecast(history)
    assert len(got) == 30 * 24 and min(r.forecast_units for r in got.values()) >= 0
    units: Counter = Counter()
    for _, product, day, n in history:
        if day:
            units[product.rstrip().upper(), day.replace(day=1)] += n or 0
    tried = [r for r in got.values() if r.month_start.year == 2024]
    assert all(r.actual_units == units[r.product_number, r.month_start] for r in tried)
    assert all(r.actual_units is None for r in got.values() if r.month_start.year == 2025)
    missed = sum(abs(r.forecast_units - r.actual_units) for r in tried)
    assert missed < 0.9 * sum(abs(units[r.product_number, r.month_start.replace(year=2023)] - r.actual_units) for r in tried)
    later = forecast([r for r in history if not r[2] or r[2].year < 2024] + [("o", "p3", date(2024, 2, 1), 5000)])
    assert all(later[r.product_number, r.month_start].forecast_units == r.forecast_units for r in tried)


def test_forecasts_add_up_all_sales_once(spark, history):
    versions = spark.createDataFrame([("P1", None)], VERSIONS)
    forecast = demand.product_demand_forecast(spark.createDataFrame(history, SALES), versions, 2024)
    # The sales are read while the histories are stored, not again for the result.
    assert "sls_quantity" not in forecast._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_without_sales(spark):
    empty, versions = spark.createDataFrame([], SALES), spark.createDataFrame([("P", None)], VERSIONS)
    assert demand.product_demand_forecast(empty, versions, 2024).count() == 0
    assert tuple(demand.slow_moving_products(empty, versions).first()) == ("P", None, 0, 0, None, 0)


def test_slow_movers_by_hand(spark):
    d = date
    sales = [("a", "x", d(2024, 1, 31), 1), ("a", "X ", d(2024, 3, 1), None), ("b", "x", None, 1), ("b", "y", d(2024, 5, 9), 1), ("c", None, d(2023, 12, 1), 1)]
    versions = [("X", d(2024, 2, 20)), ("x ", d(2024, 8, 1)), ("Y", None), ("never", d(2020, 1, 1)), ("later", d(2025, 1, 1)), (None, None)]
    got = demand.slow_moving_products(spark.createDataFrame(sales, SALES), spark.createDataFrame(versions, VERSIONS)).collect()
    assert sorted(map(tuple, got)) == [
        ("LATER", d(2025, 1, 1), 0, 0, None, 0),
        ("NEVER", d(2020, 1, 1), 6, 6, None, 0),
        ("X", d(2024, 2, 20), 4, 3, d(2024, 3, 1), 3),
        ("Y", None, 6, 5, d(2024, 5, 9), 1),
    ]
