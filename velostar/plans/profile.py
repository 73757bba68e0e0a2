"""Inventory and column profile of the input tables, the first step of exploring the warehouse.

Each table is scanned once: one aggregation computes its row count and the NULL count of every
column together, and the single result row is unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.sources.schemas import SOURCES

PROFILED_TABLES = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "extract_lines",
]


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: table, column, 1-based position, Spark SQL type name and NULL count."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        nulls = df.agg(*[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n{i}") for i, f in enumerate(fields)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).cast("int").alias("ordinal"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").cast("long").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(nulls.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL over the input tables.
TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in PROFILED_TABLES
)

_EXTRACT_LINE_TYPES = [
    ("line_id", "bigint"),
    ("batch_id", "bigint"),
    ("file_name", "string"),
    ("line_no", "int"),
    ("received_at", "timestamp_ntz"),
    ("line", "string"),
]

_COLUMN_TYPES = {t: [(f.name, f.dataType.simpleString()) for f in s.fields] for t, (_, s) in SOURCES.items()}
_COLUMN_TYPES["extract_lines"] = _EXTRACT_LINE_TYPES

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS ordinal, '{ty}' AS data_type, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {t}"
    for t in PROFILED_TABLES
    for i, (c, ty) in enumerate(_COLUMN_TYPES[t])
)
