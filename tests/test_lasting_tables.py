"""The key register, the buyer summaries and the checks after a load. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from velostar.plans import buyer_counts, jobs, key_register, load_checks, loads
from velostar.plans.silver import Silver

from conftest import as_bag


def keys_of(store, dimension="customer"):
    return {r.business_key: (r.surrogate_key, r.first_batch_id) for r in key_register.registered_keys(store, dimension).collect()}


def snapshot(spark):
    customers = spark.createDataFrame([(30,), (4,), (4,), (None,)], "cst_id long")
    versions = [("CO-RF-FR-b ", dt.datetime(2020, 1, 1)), ("AB-CD-FR-B", dt.datetime(2010, 1, 1)), ("CO-RF-A", None), ("CO-RF-C", dt.datetime(2015, 1, 1)), (None, None)]
    return customers, spark.createDataFrame(versions, "prd_key string, prd_start_dt timestamp_ntz")


def test_register_matches_reference_sql(spark, duck, small_dir):
    got = jobs.surrogate_key_register(spark, small_dir).collect()
    assert as_bag(got) == as_bag(duck.execute(key_register.SURROGATE_KEY_REGISTER_SQL).fetchall())


def test_buyers_of_any_period(spark, tmp_path):
    store = loads.new_run(spark, str(tmp_path)).store
    kind = "sls_cust_id long, sls_order_dt date, received_at timestamp_ntz, batch_id long"
    january, march, next_year = dt.date(2024, 1, 31), dt.date(2024, 3, 1), dt.date(2025, 1, 1)
    first = [(i, january, None, None) for i in range(60)] + [(1, None, None, None), (None, next_year, None, None)]
    at = dt.datetime(2025, 2, 1)
    later = [(i, march, at, 7) for i in range(50, 90)] + [(1, march, at, 8), (1, march, dt.datetime(2025, 1, 1), 9)]
    buyer_counts.add_buyers(store, spark.createDataFrame(first, kind))
    files = lambda: {r.f for r in store.read_deliveries("gold", "monthly_buyers", by="month").selectExpr("month || _metadata.file_name AS f").collect()}
    before = files()
    want = {
        ("month", january): (60, None),
        ("month", dt.date(2024, 3, 1)): (41, 8),
        ("quarter", dt.date(2024, 1, 1)): (90, 8),
        ("year", dt.date(2024, 1, 1)): (90, 8),
    } | {(p, next_year): (0, None) for p in ("month", "quarter", "year")}
    want[("month", dt.date(2024, 1, 1))] = want.pop(("month", january))
    for _ in range(2):
        buyer_counts.add_buyers(store, spark.createDataFrame(later, kind))
        found = {(r.period, r.period_start): (r.approx_customers, r.last_batch_id) for r in buyer_counts.buyers_by_period(store).collect()}
        assert found == want
    # The delivery left the summaries of other months as they were.
    assert before < files()

    # More buyers than a summary holds: within 5%, and the same after a repeat.
    many = spark.range(100_000).selectExpr("id AS sls_cust_id", "DATE'2023-05-05' AS sls_order_dt", "CAST(NULL AS TIMESTAMP_NTZ) AS received_at", "1L AS batch_id")
    estimates = []
    for rows in (many, many.filter("sls_cust_id % 3 = 0")):
        buyer_counts.add_buyers(store, rows)
        estimates.append(buyer_counts.buyers_by_period(store).filter("period = 'year' AND year(period_start) = 2023").first().approx_customers)
    assert abs(estimates[0] - 100_000) < 5_000 and estimates[0] == estimates[1]


def test_checks_after_a_load(spark):
    day = lambda n: dt.date(2024, 1, n)
    make = spark.createDataFrame
    silver = Silver(
        crm_cust_info=make([(1, "Ann", None), (1, "Bo ", "Lee"), (None, None, " Poe"), (2, "", "")], "cst_id long, cst_firstname string, cst_lastname string"),
        crm_prd_info=make([(1, 5, day(2), day(1)), (2, -1, day(1), None), (3, None, None, None)], "prd_id long, prd_cost int, prd_start_dt date, prd_end_dt date"),
        crm_sales_details=make(
            [
                ("A", 1, day(1), day(2), day(3), 10, 2, 5),
                ("a ", 1, day(3), day(2), None, 10, 2, 6),
                ("B", 2, None, day(4), day(3), None, 1, 1),
                (None, None, None, None, None, 2_000_000_000, 2_000_000, 2_000_000),
            ],
            "sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
        ),
        erp_cust_az12=make([("x",), ("X ",), ("y",)], "cid string"),
        erp_loc_a101=make([], "cid string"),
        erp_px_cat_g1v2=make([("c",), (None,)], "id string"),
    )
    customers, products = make([(1,), (1,), (1,), (None,), (None,), (7,), (7,)], "customer_id long"), make([("a",), ("A",), ("b",)], "product_number string")
    checks = {r.check_id: (r.rows_checked, r.violations) for r in load_checks.warehouse_quality_checks(silver, customers, products).collect()}
    assert checks == {
        "silver_customers.id": (4, 3),
        "silver_customers.name": (4, 2),
        "silver_products.id": (3, 0),
        "silver_products.cost": (3, 2),
        "silver_products.dates": (3, 1),
        "silver_sales.dates": (4, 2),
        "silver_sales.amounts": (4, 3),
        "silver_demographics.cid": (3, 2),
        "silver_locations.cid": (0, 0),
        "silver_categories.id": (2, 1),
        "dim_customers.customer_id": (7, 7),
        "dim_products.product_number": (3, 2),
    }
    found = load_checks.duplicated_sales(silver.crm_sales_details, customers, products).collect()
    assert as_bag(found) == as_bag([("product", "A", 2, 2, 20, 20), ("customer", "1", 3, 2, 20, 40)])


def test_duplicated_sales_match_reference_sql(spark, duck, small_dir):
    assert as_bag(jobs.duplicated_sales(spark, small_dir).collect()) == as_bag(duck.execute(load_checks.DUPLICATED_SALES_SQL).fetchall())
