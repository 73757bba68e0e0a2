"""Cleansing rules, dense surrogate keys, dimension lookups and the star's join semantics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from velostar.operators import lookup_join, with_surrogate_key
from velostar.plans.gold import build_star
from velostar.plans.silver import (
    build_silver,
    clean_customers,
    clean_demographics,
    clean_products,
    clean_sales,
)
from velostar.sources.schemas import (
    CRM_CUST_INFO,
    CRM_PRD_INFO,
    CRM_SALES_DETAILS,
    ERP_CUST_AZ12,
    ERP_LOC_A101,
    ERP_PX_CAT_G1V2,
)
from velostar.sources.tables import Bronze

from conftest import as_bag

# (raw sales, quantity, raw price) -> (sales, price): the repair rules on raw values.
REPAIR_CASES = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((99, 2, 10), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((50, 2, -10), (20, 25)),
    ((20, 2, 0), (0, 10)),
    ((25, 2, None), (25, 12)),
    ((-25, 2, None), (None, -12)),
    ((None, 2, -10), (20, None)),
    ((None, 2, None), (None, None)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((20, None, 10), (20, 10)),
]


def sales_rows(spark, triples):
    rows = [(f"SO{i}", "P1", 1, 20240101, 20240105, 20240110, s, q, p) for i, (s, q, p) in enumerate(triples)]
    return spark.createDataFrame(rows, CRM_SALES_DETAILS)


def test_sales_repair_truth_table(spark):
    cleaned = clean_sales(sales_rows(spark, [c for c, _ in REPAIR_CASES])).orderBy("sls_ord_num")
    got = {r["sls_ord_num"]: (r["sls_sales"], r["sls_price"]) for r in cleaned.collect()}
    for i, (_, expected) in enumerate(REPAIR_CASES):
        assert got[f"SO{i}"] == expected, REPAIR_CASES[i]


def test_sales_dates(spark):
    rows = [("SO1", "P", 1, 20130228, 0, 5489, 1, 1, 1), ("SO2", "P", 1, 20130231, None, 20991231, 1, 1, 1)]
    out = clean_sales(spark.createDataFrame(rows, CRM_SALES_DETAILS)).orderBy("sls_ord_num").collect()
    assert [(r.sls_order_dt, r.sls_ship_dt, r.sls_due_dt) for r in out] == [
        (dt.date(2013, 2, 28), None, None),
        (None, None, dt.date(2099, 12, 31)),
    ]


def test_newest_customer_revision_wins(spark):
    rows = [
        (1, "K1", " Ann ", "Lee ", " s", "f", dt.date(2020, 1, 1)),
        (1, "K1", "Ann", "Lee", "M", "F", dt.date(2020, 2, 1)),
        (1, "K1", "Old", "Lee", "M", "F", None),
        (None, "K9", "Nobody", "X", "S", "M", dt.date(2021, 1, 1)),
        (2, "K2", "\tTab", None, None, "Female", None),
    ]
    out = clean_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).orderBy("cst_id").collect()
    assert [(r.cst_id, r.cst_firstname, r.cst_marital_status, r.cst_gndr, r.cst_create_date) for r in out] == [
        (1, "Ann", "Married", "Female", dt.date(2020, 2, 1)),
        (2, "\tTab", "n/a", "n/a", None),
    ]


def test_product_keys_and_versions(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-XY-001", "Frame", None, "m ", ts(2011, 7, 1, 10, 30), ts(2011, 1, 1)),
        (2, "AB-CD-XY-001", "Frame", -5, "x", ts(2012, 7, 1), None),
        (3, "AB", "Short", 10, None, None, None),
        (4, "AA-AA-X", "Twin A", 1, "T", ts(2015, 1, 1), None),
        (5, "BB-BB-X", "Twin B", 1, "T", ts(2016, 1, 1), None),
    ]
    out = clean_products(spark.createDataFrame(rows, CRM_PRD_INFO)).orderBy("prd_id").collect()
    assert [(r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_start_dt, r.prd_end_dt) for r in out] == [
        ("AB_CD", "XY-001", 0, "Mountain", dt.date(2011, 7, 1), dt.date(2012, 6, 30)),
        ("AB_CD", "XY-001", -5, "n/a", dt.date(2012, 7, 1), None),
        ("AB", "", 10, "n/a", None, None),
        ("AA_AA", "X", 1, "Touring", dt.date(2015, 1, 1), None),
        ("BB_BB", "X", 1, "Touring", dt.date(2016, 1, 1), None),
    ]


def test_future_birth_dates_are_dropped(spark):
    rows = [("NASCU1", dt.date(2025, 6, 30), " female "), ("CU2", dt.date(2025, 7, 1), "MALE"), (None, None, None)]
    out = clean_demographics(spark.createDataFrame(rows, ERP_CUST_AZ12)).collect()
    assert [(r.cid, r.bdate, r.gen) for r in out] == [("CU1", dt.date(2025, 6, 30), "Female"), ("CU2", None, "Male"), (None, None, "n/a")]


def test_surrogate_keys_are_dense_and_ordered(spark):
    # Many ties on the leading column, NULLs first, several partition counts.
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    df = df.withColumn("a", F.when(F.col("b") % 101 == 0, None).otherwise(F.col("a")))
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    expected = df.select("a", "b", F.row_number().over(Window.orderBy(*order)).cast("long").alias("k"))
    for parts in (1, 3, 8, 17):
        keyed = with_surrogate_key(df, "k", order, num_partitions=parts)
        assert keyed.rows == 5000
        assert as_bag(keyed.df.collect()) == as_bag(expected.collect())


def test_salted_join_equals_plain_join(spark):
    # A skewed fact: one key holds most rows, some keys are NULL or unknown.
    fact = spark.range(0, 3000).select(
        F.col("id").alias("line"),
        F.when(F.col("id") % 3 != 0, F.lit("HOT")).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))
        ).alias("fk"),
    )
    dim = spark.createDataFrame(
        [("HOT", "hot-a"), ("HOT", "hot-b"), ("K3", "three"), ("K9", "nine"), (None, "null-key")], "dk string, attr string"
    )
    plain = fact.join(dim, fact["fk"] == dim["dk"], "left").select("line", "attr")
    salted = lookup_join(fact, dim, "fk", "dk", dim_rows=5, max_broadcast_bytes=0).select(
        "line", "attr"
    )
    broadcast = lookup_join(fact, dim, "fk", "dk", dim_rows=5).select("line", "attr")
    expected = as_bag(plain.filter(F.col("attr").isNull() | (F.col("attr") != "null-key")).collect())
    assert as_bag(salted.collect()) == expected
    assert as_bag(broadcast.collect()) == expected


def tiny_bronze(spark) -> Bronze:
    ts = dt.datetime
    return Bronze(
        crm_cust_info=spark.createDataFrame(
            [
                (1, "CM1", "Ann", "Lee", "S", "n/a", dt.date(2020, 1, 1)),
                (2, "CM2", "Bo", None, "M", "M", dt.date(2020, 1, 1)),
            ],
            CRM_CUST_INFO,
        ),
        crm_prd_info=spark.createDataFrame(
            [
                (10, "AA-AA-X", "Twin A", 5, "T", ts(2015, 1, 1), None),
                (11, "BB-BB-X", "Twin B", 6, "T", ts(2016, 1, 1), None),
                (12, "CC-CC-Y", "Solo", 7, "M", ts(2014, 1, 1), None),
            ],
            CRM_PRD_INFO,
        ),
        crm_sales_details=spark.createDataFrame(
            [
                ("SO1", "x ", 1, 20240101, 20240102, 20240103, 10, 1, 10),
                ("SO2", "Y", 2, 20240101, 20240102, 20240103, 20, 2, 10),
                ("SO3", "Z", 99, 0, 20240102, 20240103, 5, 1, 5),
            ],
            CRM_SALES_DETAILS,
        ),
        erp_cust_az12=spark.createDataFrame(
            [("NASCM1", dt.date(1990, 5, 5), "Female"), ("cm2 ", None, "M"), ("CM2", dt.date(1980, 1, 1), "F")], ERP_CUST_AZ12
        ),
        erp_loc_a101=spark.createDataFrame([("CM-1", "DE"), ("CM-3", "US")], ERP_LOC_A101),
        erp_px_cat_g1v2=spark.createDataFrame([("AA_AA", "Bikes", "Road", "Yes")], ERP_PX_CAT_G1V2),
    )


def test_star_semantics(spark):
    star = build_star(build_silver(tiny_bronze(spark)))
    customers = star.dim_customers.orderBy("customer_key").collect()
    # Customer 2 matches two ERP rows (case and trailing spaces ignored), so it appears twice.
    assert [(r.customer_key, r.customer_id, r.gender, r.country) for r in customers] == [
        (1, 1, "Female", "Germany"),
        (2, 2, "Male", None),
        (3, 2, "Male", None),
    ]
    assert star.customers.rows == 3
    products = star.dim_products.orderBy("product_key").collect()
    assert [(r.product_key, r.product_number, r.category) for r in products] == [(1, "Y", None), (2, "X", "Bikes"), (3, "X", None)]
    fact = star.fact_sales.collect()
    by_order = {}
    for r in fact:
        by_order.setdefault(r.order_number, []).append((r.product_key, r.customer_key))
    # 'x ' finds both open versions of X; customer 2 has two dimension rows; unknown keys stay NULL.
    assert sorted(by_order["SO1"]) == [(2, 1), (3, 1)]
    assert sorted(by_order["SO2"]) == [(1, 2), (1, 3)]
    assert by_order["SO3"] == [(None, None)]


def test_close_versions_with_a_hot_key_matches_a_window(spark):
    from velostar.operators import close_versions

    # One key holds most rows, NULL keys form one group, starts repeat and include NULL (made up).
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 5 == 0, F.lit(None)).when(F.col("id") % 3 == 0, F.concat(F.lit("K"), (F.col("id") % 7).cast("string"))).otherwise(F.lit("HOT")).alias("k"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, cast(id % 400 as int))")).alias("s"),
        F.col("id").alias("tie"),
    )
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("tie").asc_nulls_first())
    want = as_bag(rows.withColumn("e", F.date_sub(F.to_date(F.lead("s").over(w)), 1)).collect())
    got = close_versions(rows, "k", "s", "e", [F.col("tie").asc_nulls_first()])
    assert as_bag(got.collect()) == want
