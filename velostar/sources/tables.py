"""Reading the bronze tables delivered as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from velostar.sources.schemas import BRONZE_TABLES, EXTRACT_LINES_TABLE


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table `<source_dir>/<name>.parquet`; columns are pruned and filters pushed at scan."""
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Bronze:
    """The six raw tables of the CRM and ERP extracts."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in BRONZE_TABLES}


def read_bronze(spark: SparkSession, source_dir: str) -> Bronze:
    """Lazily bind the six bronze tables of a source folder."""
    return Bronze(**{n: read_table(spark, source_dir, n) for n in BRONZE_TABLES})


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered extract files, one row per text line."""
    return read_table(spark, source_dir, EXTRACT_LINES_TABLE)
