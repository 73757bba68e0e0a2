"""Sources and sinks: schemas, Parquet and CSV readers, extract-line parsing and the table store."""

from velostar.sources.schemas import SOURCES, BRONZE_TABLES, FILE_TABLES
from velostar.sources.tables import Bronze, read_bronze, read_table, read_extract_lines

__all__ = ["SOURCES", "BRONZE_TABLES", "FILE_TABLES", "Bronze", "read_bronze", "read_table", "read_extract_lines"]
