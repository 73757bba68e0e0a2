"""Column rules: integer division, rounding, calendar differences, code maps and formats."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from velostar.functions import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    decimal_label,
    first_known,
    format_n,
    format_n0,
    int_avg,
    int_div,
    int_to_date,
    map_codes,
    months_between_calendar,
    round_half_away,
    round_half_away_units,
    strip_chars,
    strip_prefix,
    years_between_calendar,
)
from velostar.plans.silver import clean_sales
from velostar.sources.schemas import SOURCES


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (25, 2), (-25, 2), (5, 0), (None, 2), (2, None)], "a int, b int")
    got = [r[0] for r in df.select(int_div("a", "b")).collect()]
    assert got == [3, -3, -3, 12, -12, None, None, None]


def test_int_avg_truncates(spark):
    df = one_col(spark, [10, 11, None], "int")
    assert df.agg(int_avg("x")).first()[0] == 10
    neg = one_col(spark, [-10, -11], "int")
    assert neg.agg(int_avg("x")).first()[0] == -10


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(12345, 1000), (-125, 1000), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [tuple(r) for r in df.select(round_half_away_units("n", "d", 2), round_half_away("n", "d", 2)).collect()]
    assert got == [(1235, 12.35), (-13, -0.13), (33, 0.33), (67, 0.67), (None, None)]


def test_calendar_differences(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(1983, 12, 31), dt.date(2003, 1, 1)), (None, dt.date(2003, 1, 1))],
        "a date, b date",
    )
    got = [tuple(r) for r in df.select(months_between_calendar("a", "b"), years_between_calendar("a", "b")).collect()]
    assert got == [(1, 0), (229, 20), (None, None)]


def test_int_to_date(spark):
    df = one_col(spark, [20130228, 0, 5489, 20130231, None, -1234567, 201302281], "int")
    got = [r[0] for r in df.select(int_to_date("x")).collect()]
    assert got == [dt.date(2013, 2, 28), None, None, None, None, None, None]


def test_int_to_date_knows_month_lengths(spark):
    df = one_col(spark, [20240229, 20230229, 19000229, 20000229, 20240431, 20241301, 20240001, 20240100, 10000101, 99991231], "int")
    got = [r[0] for r in df.select(int_to_date("x").cast("string")).collect()]
    assert got == ["2024-02-29", None, None, "2000-02-29", None, None, None, None, "1000-01-01", "9999-12-31"]


def test_silver_sales_are_compiled(spark, capfd):
    """Java only interprets methods of more than 8,000 bytes, which takes many times longer."""
    schema = SOURCES["crm_sales_details"][1]
    clean_sales(spark.createDataFrame([], schema).union(spark.range(1).select(*[F.col("id").cast(f.dataType) for f in schema]))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capfd.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_code_maps(spark):
    df = one_col(spark, [" f", "Female", None, "m ", "", "X"], "string")
    assert [r[0] for r in df.select(map_codes("x", CRM_GENDER)).collect()] == ["Female", "n/a", "n/a", "Male", "n/a", "n/a"]
    assert [r[0] for r in df.select(map_codes("x", ERP_GENDER)).collect()] == ["Female", "Female", "n/a", "Male", "n/a", "n/a"]


def test_country_map_keeps_unknown_names_trimmed(spark):
    df = one_col(spark, [" DE ", "usa", " ", " Peru", None, "\tFR"], "string")
    got = [r[0] for r in df.select(map_codes("x", COUNTRY, keep_unmapped=True)).collect()]
    assert got == ["Germany", "United States", "n/a", "Peru", "n/a", "\tFR"]


def test_strip_prefix_and_chars(spark):
    df = one_col(spark, ["NASCU1", "CUNAS1", "NASNAS1", "nasCU2", None], "string")
    assert [r[0] for r in df.select(strip_prefix("x", "NAS")).collect()] == ["CU1", "CUNAS1", "NAS1", "CU2", None]
    ids = one_col(spark, ["CM-0001", "cm--02", None], "string")
    assert [r[0] for r in ids.select(strip_chars("x", "-")).collect()] == ["CM0001", "cm02", None]


def test_first_known(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a string, b string")
    assert [r[0] for r in df.select(first_known(["a", "b"])).collect()] == ["Male", "Female", "n/a", "Male"]


def test_formats_and_labels(spark):
    df = spark.createDataFrame([(1234567, 1250), (-1234, 700), (0, 5), (None, -50), (7, None)], "n long, h long")
    got = [tuple(r) for r in df.select(format_n("n"), format_n0("n"), decimal_label("h", "%")).collect()]
    assert got == [
        ("1,234,567.00", "1,234,567", "12.5%"),
        ("-1,234.00", "-1,234", "7%"),
        ("0.00", "0", "0.05%"),
        (None, None, "-0.5%"),
        ("7.00", "7", "%"),
    ]
