"""Deliveries through all layers, tables shared by two sessions, and loads that set bad rows aside.

All rows and lines are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from velostar.plans import loads
from velostar.sources.schemas import SOURCES
from test_loads import write_extracts


@pytest.fixture
def loaded(spark, tmp_path):
    """A new warehouse with a snapshot in bronze."""
    src = write_extracts(str(tmp_path / "src"))

    def make(name: str) -> loads.Run:
        run = loads.new_run(spark, str(tmp_path / name))
        loads.load_bronze(spark, run, src)
        return run

    return make


def test_two_sessions_on_one_warehouse(spark, tmp_path):
    here, there = (loads.new_run(spark, str(tmp_path / "shared")).store for _ in range(2))
    here.replace(spark.range(3), "bronze", "numbers")
    there.replace(spark.range(10, 14), "bronze", "numbers")
    here.write_deliveries(spark.createDataFrame([(99, 1)], "id long, batch_id long"), "bronze", "numbers")
    for rows in (here.read("bronze", "numbers"), there.read("bronze", "numbers"), spark.table("bronze.numbers")):
        assert sorted(r.id for r in rows.collect()) == [10, 11, 12, 13, 99]


def test_bad_rows_are_set_aside_with_their_reason(spark, tmp_path):
    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
    good, comma, date, number = "1,A,Ann, Lee,S,F,2024-02-29\r", '2,B,"Al, Jr",Roe,M,M,2024-01-01', "3,C,Al,Roe,M,M,2023-02-29", "x4,D,Al,Roe,M,M,2023-02-30\r"
    parts = {"a": [header, good, comma, "", good], "b": [header], "c": ["other names,of,any,kind", date, number, "\r", header, "7,,,,,,"]}
    folder = tmp_path / SOURCES["crm_cust_info"][0]
    folder.mkdir(parents=True)
    for name, lines in parts.items():
        (folder / f"{name}.csv").write_bytes("".join(f"{line}\n" for line in lines).encode())
    run = loads.new_run(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        rejects = loads.load_bronze_setting_bad_rows_aside(run, str(tmp_path), ["crm_cust_info"]).collect()
        assert sorted(tuple(r)[1:] for r in rejects if r.reason == "field_count") == [("", "field_count", None), ("", "field_count", None), (comma, "field_count", None)]
        bad = {r.line: r.column_name for r in rejects if r.reason == "bad_value"}
        assert bad == {date: "cst_create_date", number.rstrip("\r"): "cst_id", header: "cst_id"} and len(rejects) == 6
        loaded = sorted(map(tuple, run.store.read("bronze", "crm_cust_info").collect()), key=str)
        assert loaded == [(1, "A", "Ann", " Lee", "S", "F", dt.date(2024, 2, 29))] * 2 + [(7, *[None] * 6)]
