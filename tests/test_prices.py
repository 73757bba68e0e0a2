"""Product version history and margins, on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from velostar.plans.prices import monthly_category_margin, product_version_history

PRODUCTS = "prd_id int, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
SALES = "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def versions(spark):
    rows = [
        (1, "AA-BB-P1", "One", 10, "R", day("2020-01-01"), None),
        (1, "AA-BB-P1", "One", 10, "R", day("2020-01-01"), None),
        (2, "AA-CC-P1", "One", 14, "R", day("2021-01-01"), None),
        (3, "AA-CC-P1", "One", None, "R", day("2022-01-01"), None),
        (4, "AA-BB-P2", "Two", 7, "M", day("2020-06-01"), None),
        (5, None, "None", 3, None, day("2020-01-01"), None),
        (6, None, "None", 5, None, None, None),
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def test_versions_follow_each_other_across_categories(spark):
    got = {(r.product_number, r.version): tuple(r)[2:] for r in product_version_history(versions(spark)).collect()}
    assert got == {
        ("P1", 1): (1, "AA_BB", "One", 10, day("2020-01-01"), day("2020-12-31"), None, None, False),
        ("P1", 2): (2, "AA_CC", "One", 14, day("2021-01-01"), day("2021-12-31"), 10, 4, True),
        ("P1", 3): (3, "AA_CC", "One", 0, day("2022-01-01"), None, 14, -14, False),
        ("P2", 1): (4, "AA_BB", "Two", 7, day("2020-06-01"), None, None, None, False),
        (None, 1): (6, None, "None", 5, None, day("2019-12-31"), None, None, False),
        (None, 2): (5, None, "None", 3, day("2020-01-01"), None, 5, -2, False),
    }


def test_no_versions(spark):
    assert product_version_history(versions(spark).limit(0)).collect() == []


def test_margin_takes_the_cost_of_the_order_date(spark):
    sales = spark.createDataFrame(
        [
            ("p1 ", day("2020-12-31"), 50, 2),  # first version: cost 10, category Bikes
            ("P1", day("2021-01-01"), 50, 2),  # second version: cost 14, category Parts
            ("P1", day("2021-01-20"), 20, None),  # no quantity, so no cost
            ("P2", day("2020-05-31"), 9, 1),  # before the first version
            ("P2", day("2020-06-01"), 0, 1),
            ("X", day("2021-01-05"), 5, 1),
            (None, day("2021-01-05"), 6, 1),
            ("P1", None, 100, 1),
        ],
        SALES,
    )
    categories = spark.createDataFrame([("AA_BB", "Bikes"), ("aa_bb ", None), ("AA_CC", "Parts"), ("AA_CC", "Tools")], "id string, cat string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in monthly_category_margin(sales, versions(spark), categories).collect()}
    assert got == {
        (2020, 12, "Bikes"): (50, 20, 30, 60.0, 0),
        (2021, 1, "Parts"): (50, 28, 22, 44.0, 20),
        (2020, 5, None): (0, 0, 0, None, 9),
        (2020, 6, "Bikes"): (0, 7, -7, None, 0),
        (2021, 1, None): (0, 0, 0, None, 11),
    }
