"""Delivered extract lines: parsing, quarantine, re-deliveries, merges and the restartable streams.

Every line below is made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from velostar.plans import loads

SALES = "source_crm/sales_details.csv"
CUST = "source_crm/cust_info.csv"
SALES_HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
CUST_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def delivery(batch_id, day, file_name, header, body, first_line_id):
    at = dt.datetime(2025, 1, day, 2, 0)
    rows = [(first_line_id, batch_id, file_name, 1, at, header)]
    rows += [(first_line_id + i + 1, batch_id, file_name, i + 2, at, text) for i, text in enumerate(body)]
    return rows


SALES_1 = [
    "SO1,P1,1,20250102,20250105,20250110,100,1,100",
    "SO2,P2,2,20241230,20250105,20250110,50,2,-25\r",
    "SO3;P3;3,20250102,20250105,20250110,1,1,1",
    "",
    "SO4,P4,x4,20250102,20250105,20250110,1,1,1",
    "SO5,P5,5,20250102,20250105,20250110,1,1,1,EXTRA",
    "SO6,P6,99999999999999999999,20250102,20250105,20250110,1,1,1",
]
SALES_2 = ["SO7,P1,1,20250109,20250112,20250119,30,3,10", "SO8,P2,2,20230615,20230620,20230625,7,1,7"]
CUSTS = [
    "5,CM5,Eve,Moe,S,F,2025-01-03",
    '6,CM6,Al,"Roe, Jr",M,M,2025-01-04',
    "7,CM7,Ida,Poe,M,F,2025-02-30",
    "1,CM1,Ann,Lee,M,F,2025-01-05",
]


def land(spark, lines, landing, batch_ids, start_seq):
    os.makedirs(landing, exist_ok=True)
    for i, b in enumerate(batch_ids):
        folder = f"{landing}-staging/{start_seq + i}"
        lines.filter(F.col("batch_id") == b).coalesce(1).write.parquet(folder)
        part = [n for n in os.listdir(folder) if n.endswith(".parquet")][0]
        t = 1_700_000_000 + (start_seq + i) * 60
        os.utime(os.path.join(folder, part), (t, t))
        os.rename(os.path.join(folder, part), f"{landing}/d{start_seq + i:04d}.parquet")


def test_tables_of_others_are_kept(spark, tmp_path):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS others")
    spark.sql(f"CREATE TABLE others.notes USING parquet LOCATION '{tmp_path}/notes' AS SELECT 7 AS id")
    store = loads.new_run(spark, str(tmp_path / "wh")).store
    with pytest.raises(ValueError, match="already has a table others.notes"):
        store.replace(spark.range(3), "others", "notes")
    assert [r.id for r in spark.table("others.notes").collect()] == [7]
    spark.sql("DROP TABLE others.notes")
