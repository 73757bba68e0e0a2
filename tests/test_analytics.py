"""Trends, segments and reports on small made-up stars, where the expected values follow from the rules."""

from __future__ import annotations

import datetime as dt

from types import SimpleNamespace

from velostar.operators import Keyed
from velostar.plans import explore, quality, trends
from velostar.plans.gold import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS, Star

D = dt.date

FACT_SCHEMA = (
    "order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, "
    "due_date date, sales_amount int, quantity int, price int"
)
PRODUCT_SCHEMA = (
    "product_key bigint, product_id bigint, product_number string, product_name string, category_id string, "
    "category string, subcategory string, maintenance string, cost int, product_line string, start_date date"
)
CUSTOMER_SCHEMA = (
    "customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string, "
    "country string, marital_status string, gender string, birthdate date, create_date date"
)


def make_star(spark, facts, products=(), customers=()) -> Star:
    f = spark.createDataFrame([tuple(r) for r in facts], FACT_SCHEMA).select(*FACT_COLUMNS)
    p = spark.createDataFrame([tuple(r) for r in products], PRODUCT_SCHEMA).select(*PRODUCT_COLUMNS)
    c = spark.createDataFrame([tuple(r) for r in customers], CUSTOMER_SCHEMA).select(*CUSTOMER_COLUMNS)
    return Star(Keyed(c, len(customers)), Keyed(p, len(products)), f)


def sale(order, product, customer, day, amount, qty=1, price=None):
    return (order, product, customer, day, None, None, amount, qty, price if price is not None else amount)


def product(key, name, cost=100, category="Bikes"):
    return (key, key, f"P{key}", name, "AA_AA", category, "Sub", "Yes", cost, "Road", D(2020, 1, 1))


def customer(key, first="Ann", last="Lee", birth=None, country="Germany"):
    return (key, key, f"CM{key}", first, last, country, "Single", "Female", birth, D(2020, 1, 1))


def test_running_total_restarts_each_year(spark):
    star = make_star(spark, [sale("S1", 1, 1, D(2020, 11, 5), 10), sale("S2", 1, 1, D(2020, 12, 5), 20), sale("S3", 1, 1, D(2021, 1, 5), 5)])
    got = [tuple(r) for r in trends.running_sales_ytd(star).collect()]
    assert got == [(D(2020, 11, 1), 10, 10), (D(2020, 12, 1), 20, 30), (D(2021, 1, 1), 5, 5)]


def test_yearly_performance_against_average_and_previous_year(spark):
    star = make_star(spark, [sale("S1", 1, 1, D(2010, 3, 1), 10), sale("S2", 1, 1, D(2013, 3, 1), 11)], [product(1, "Frame")])
    got = [tuple(r) for r in trends.product_yearly_performance(star).collect()]
    assert got == [
        (2010, "Frame", 10, 10, 0, "avg", None, None, "No Change"),
        (2013, "Frame", 11, 10, 1, "Above avg", 10, 1, "Increasing"),
    ]


def test_cost_bands(spark):
    costs = [-1, 0, 750, 751, 1500, 1501, None]
    star = make_star(spark, [], [product(i + 1, f"N{i}", c) for i, c in enumerate(costs)])
    got = {r.product_name: (r.segment, r.products_in_segment) for r in trends.product_cost_segments(star.dim_products).collect()}
    assert [got[f"N{i}"][0] for i in range(7)] == [None, "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", None]
    assert got["N0"][1] == 2 and got["N1"][1] == 2 and got["N5"][1] == 1


def test_category_share_labels(spark):
    facts = [sale("S1", 1, 1, D(2024, 1, 1), 1), sale("S2", 2, 1, D(2024, 1, 1), 2), sale("S3", 3, 1, None, 5)]
    star = make_star(spark, facts, [product(1, "A", category="Bikes"), product(2, "B", category="Parts"), product(3, "C", category=None)])
    got = {r.category: (r.revenue, r.total_revenue, r.share_pct, r.share_label) for r in trends.category_sales_share(star).collect()}
    assert got == {"Bikes": (1, 8, 12.5, "12.5%"), "Parts": (2, 8, 25.0, "25%"), None: (5, 8, 62.5, "62.5%")}


def test_top_and_bottom_products(spark):
    facts = [sale(f"S{i}", k, 1, D(2024, 1, 1), amt) for i, (k, amt) in enumerate([(1, 50), (2, 40), (3, 40), (4, 10), (5, 5), (6, 1), (9, 7)])]
    facts.append(("SX", 7, 1, D(2024, 1, 1), None, None, None, 1, None))
    star = make_star(spark, facts, [product(k, f"N{k}") for k in range(1, 8)])
    top = [tuple(r) for r in explore.top_products(star).collect()]
    assert top == [(1, "N1", 50), (2, "N2", 40), (3, "N3", 40), (4, "N4", 10), (5, None, 7)]
    bottom = [tuple(r) for r in explore.bottom_products(star).collect()]
    assert bottom == [(1, "N7", None), (2, "N6", 1), (3, "N5", 5), (4, None, 7), (5, "N4", 10)]


def test_customer_cohorts(spark):
    facts = [
        sale("A1", 1, 1, D(2024, 1, 31), 10), sale("A2", 1, 1, D(2024, 2, 1), 5), sale("A3", 1, 1, D(2024, 2, 9), 5),
        sale("B1", 1, 2, D(2024, 2, 3), 7), sale("B2", 1, 2, D(2025, 2, 3), 1),
        sale("N1", 1, None, D(2024, 1, 5), 99), sale("U1", 1, 2, None, 50),
    ]
    star = make_star(spark, facts, [product(1, "A")], [customer(1), customer(2)])
    got = [tuple(r) for r in trends.customer_cohorts(star).collect()]
    assert got == [(D(2024, 1, 1), 0, 1, 10), (D(2024, 1, 1), 1, 1, 10), (D(2024, 2, 1), 0, 1, 7), (D(2024, 2, 1), 12, 1, 1)]


def test_shipping_performance(spark):
    def line(order, day, ship, due):
        return (order, 1, 1, day, ship, due, 10, 1, 10)

    facts = [
        line("S1", D(2024, 3, 1), D(2024, 3, 4), D(2024, 3, 10)),
        line("S2", D(2024, 3, 5), D(2024, 3, 12), D(2024, 3, 10)),
        line("S3", D(2024, 3, 9), D(2024, 3, 8), D(2024, 3, 20)),
        line("S4", D(2024, 3, 9), None, D(2024, 3, 20)),
        line("S5", None, D(2024, 3, 8), None),
    ]
    star = make_star(spark, facts, [product(1, "A")], [customer(1)])
    got = [tuple(r) for r in trends.shipping_performance(star).collect()]
    # Days to ship 3, 7 and -1 over three shipped lines: 9 div 3 = 3.
    assert got == [(D(2024, 3, 1), 4, 3, 3, 1, 1)]


def test_counts_by_country_and_category(spark):
    countries = ["France", "Germany", None, "Germany", None, "France", "Germany"]
    star = make_star(spark, [], [product(k, "N", category=c) for k, c in enumerate(["Bikes", None, "Bikes"])], [customer(k, country=c) for k, c in enumerate(countries)])
    assert [tuple(r) for r in explore.customers_by_country(star.dim_customers).collect()][0] == ("Germany", 3)
    assert {tuple(r) for r in explore.customers_by_country(star.dim_customers).collect()} == {("Germany", 3), ("France", 2), (None, 2)}
    assert [tuple(r) for r in explore.products_by_category(star.dim_products).collect()] == [("Bikes", 2), (None, 1)]


def test_inconsistent_amounts(spark):
    # sales, quantity, price: the first three are fine or repeated, each other one breaks a rule.
    amounts = [(6, 2, 3), (6, 2, 3), (None, 2, 3), (None, 2, 3), (6, None, 3), (6, 2, None), (0, 0, 3), (-6, 2, -3), (7, 2, 3), (2**31 - 1, 2**30, 4)]
    lines = spark.createDataFrame([("S", *a) for a in amounts], "sls_ord_num string, sls_sales int, sls_quantity int, sls_price int")
    got = [tuple(r)[1:] for r in quality.dq_sales_consistency(SimpleNamespace(crm_sales_details=lines)).collect()]
    assert got == [(None, 2, 3), (-6, 2, -3), (0, 0, 3), (6, None, 3), (6, 2, None), (7, 2, 3), (2**31 - 1, 2**30, 4)]
