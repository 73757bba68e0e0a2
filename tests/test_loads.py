"""CSV ingest, layer loads, audit rows, reruns and failures, on small files written by the tests.

The extract rows below are made up for the tests; they include padded text, empty fields and a
name with a quote character.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from velostar.plans import loads

EXTRACTS = {
    "source_crm/cust_info.csv": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,CM1, Ann ,Lee,S,F,2020-01-01",
        "1,CM1,Ann,Lee,M,F,2020-02-01",
        ",CM9,Nobody,X,,,",
        '2,CM2,"Bo,Jr,M,M,2021-05-05',
    ],
    "source_crm/prd_info.csv": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,AA-AA-X1,Frame,100,R ,2015-01-01 00:00:00,",
        "11,AA-AA-X1,Frame,120,R,2016-01-01 00:00:00,2015-06-30 00:00:00",
        "12,BB-BB-Y1, Tube,,,2014-01-01 00:00:00,",
    ],
    "source_crm/sales_details.csv": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO1,X1,1,20240101,20240105,20240110,100,1,100",
        "SO1,Y1,2,20240101,20240105,20240110,,2,50",
        "SO2,X1,9,0,20240105,20240110,30,1,-30",
    ],
    "source_erp/loc_a101.csv": ["cid,cntry", "CM-1,DE", "CM-2, usa ", "CM-3,"],
    "source_erp/cust_az12.csv": ["cid,bdate,gen", "NASCM1,1990-01-01,Female", "CM2,2090-01-01, M"],
    "source_erp/px_cat_g1v2.csv": ["id,cat,subcat,maintenance", "AA_AA,Bikes,Road,Yes"],
}


def write_extracts(folder, skip=()):
    for relative, lines in EXTRACTS.items():
        if relative in skip:
            continue
        path = os.path.join(folder, relative)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return folder


def test_failed_load_is_audited_raised_and_keeps_previous_version(spark, tmp_path):
    good = write_extracts(str(tmp_path / "good"))
    root = str(tmp_path / "warehouse")
    loads.refresh_warehouse(spark, loads.new_run(spark, root), good)
    before = loads.new_run(spark, root).store.read("bronze", "erp_loc_a101").count()
    broken = write_extracts(str(tmp_path / "broken"), skip=("source_erp/loc_a101.csv",))
    run = loads.new_run(spark, root)
    with pytest.raises(loads.LoadError):
        loads.refresh_warehouse(spark, run, broken)
    audit = [tuple(r) for r in run.store.audit(run.run_id).orderBy("seq").select("table_name", "row_count", "status").collect()]
    assert audit == [
        ("crm_cust_info", 4, "ok"),
        ("crm_prd_info", 3, "ok"),
        ("crm_sales_details", 3, "ok"),
        ("erp_loc_a101", None, "failed"),
    ]
    error = run.store.audit(run.run_id).filter("status = 'failed'").first().error
    assert error
    assert loads.new_run(spark, root).store.read("bronze", "erp_loc_a101").count() == before


def test_malformed_csv_fails_the_load(spark, tmp_path):
    src = write_extracts(str(tmp_path / "src"))
    with open(os.path.join(src, "source_crm/sales_details.csv"), "a", encoding="utf-8") as f:
        f.write("SO3,X1,notanumber,20240101,20240105,20240110,1,1,1\n")
    run = loads.new_run(spark, str(tmp_path / "warehouse"))
    with pytest.raises(loads.LoadError):
        loads.load_bronze(spark, run, src)
    statuses = [r.status for r in run.store.audit(run.run_id).orderBy("seq").collect()]
    assert statuses == ["ok", "ok", "failed"]
