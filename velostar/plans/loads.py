"""Warehouse loads: bronze from CSV, silver from bronze, gold from silver, with an audit trail.

Every table load replaces the table through the versioned store (the previous version stays
readable until the new one is committed) and appends one audit row: layer, table, rows written,
status and error. The first failure is recorded and then raised, so a broken run is visible both in
the audit table and to the caller; tables loaded before keep their new contents.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar import AS_OF, LOADED_AT
from velostar.operators import Keyed, shared_dir
from velostar.plans import reports
from velostar.plans.gold import Star, dim_customers, dim_products, fact_sales, over_star
from velostar.plans.silver import (
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
    build_silver,
)
from velostar.sources.csv import read_extract, read_lines
from velostar.sources.extracts import bad_column, line_text, parse_lines, typed_rows
from velostar.sources.schemas import BRONZE_TABLES, SOURCES
from velostar.sources.store import TableStore
from velostar.sources.tables import Bronze

LAYERS = ["bronze", "silver", "gold"]
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"]


class LoadError(RuntimeError):
    """A table load failed; the audit table holds the failed row."""


@dataclass
class Run:
    """One warehouse run: its id and the next audit sequence number."""

    store: TableStore
    run_id: str
    seq: int = 0
    pending: list = field(default_factory=list)
    staged: list = field(default_factory=list)

    def load(self, layer: str, name: str, build: Callable[[], DataFrame]) -> int:
        """Build and replace one table, auditing the outcome; raises LoadError on failure."""
        started = time.monotonic()
        self.seq += 1
        try:
            rows = self.store.replace(build(), layer, name)
        except Exception as exc:
            message = f"{type(exc).__name__}: {str(exc).strip() or repr(exc)}"
            self.pending.append(
                (self.run_id, self.seq, layer, name, None, "failed", message, int(time.monotonic() - started))
            )
            self.flush()
            raise LoadError(f"loading {layer}.{name} failed: {message}") from exc
        self.pending.append((self.run_id, self.seq, layer, name, rows, "ok", None, int(time.monotonic() - started)))
        return rows

    def stage(self, layer: str, name: str, build: Callable[[], DataFrame]) -> tuple:
        """Build and write one table without making it current; raises LoadError on failure.

        The audit row is recorded when the staged tables are committed (`commit_staged`).
        """
        started = time.monotonic()
        self.seq += 1
        try:
            record = self.store.stage(build(), layer, name)
        except Exception as exc:
            message = f"{type(exc).__name__}: {str(exc).strip() or repr(exc)}"
            # Tables staged before are not published either; they must not be committed by a later layer.
            for (_, staged, _, _, _), seq, seconds in self.staged:
                self.pending.append((self.run_id, seq, layer, staged, None, "failed", f"not published: {name} failed", seconds))
            self.staged = []
            self.pending.append(
                (self.run_id, self.seq, layer, name, None, "failed", message, int(time.monotonic() - started))
            )
            self.flush()
            raise LoadError(f"loading {layer}.{name} failed: {message}") from exc
        self.staged.append((record, self.seq, int(time.monotonic() - started)))
        return record

    def commit_staged(self) -> None:
        """Make every staged table current at once and audit them."""
        self.store.commit([record for record, _, _ in self.staged])
        for (layer, name, _, _, rows), seq, seconds in self.staged:
            self.pending.append((self.run_id, seq, layer, name, rows, "ok", None, seconds))
        self.staged = []
        self.flush()

    def flush(self) -> None:
        """Append the audit rows recorded since the last flush (done after every layer)."""
        if self.pending:
            self.store.append_audit(self.pending)
            self.pending = []

    def counts(self, layer: str | None = None) -> DataFrame:
        """The rows written by this run: layer, table_name, row_count, in load order."""
        self.flush()
        audit = self.store.audit(self.run_id).filter(F.col("status") == "ok")
        if layer is not None:
            audit = audit.filter(F.col("layer") == layer)
        return audit.orderBy("seq").select("layer", "table_name", "row_count")


def new_run(spark: SparkSession, root: str | None = None) -> Run:
    """A run on the warehouse at `root` (default: a new folder in the shared checkpoint folder)."""
    folder = root or f"{shared_dir(spark)}/velostar-warehouse-{uuid.uuid4().hex}"
    return Run(TableStore(spark, folder), uuid.uuid4().hex)


def load_bronze(spark: SparkSession, run: Run, source_dir: str, mode: str = "FAILFAST") -> None:
    """Replace the six bronze tables from the CSV extracts under `source_dir`, in source order."""
    for table in BRONZE_TABLES:
        run.load("bronze", table, lambda t=table: read_extract(spark, source_dir, t, mode))
    run.flush()


def load_bronze_setting_bad_rows_aside(run: Run, source_dir: str, tables: list[str]) -> DataFrame:
    """Replace bronze `tables` with the good rows of their extracts, however many others are bad.

    The bad ones, which `bronze.load_rejects` then holds, are returned: their table, the text without a trailing
    carriage return, whether the number of fields or a value is wrong, and the first column whose value is.
    Loaded and rejected rows add up to those of the extract.
    """
    spark, rejects = run.store.spark, []
    for table in tables:
        file_name, schema = SOURCES[table]
        lines = read_lines(spark, f"{source_dir.rstrip('/')}/{file_name}")
        parsed = parse_lines(lines.select("line", F.lit(file_name).alias("file_name"), F.lit(2).alias("line_no")))
        run.load("bronze", table, lambda p=parsed, f=file_name: typed_rows(p, f, keep=()))
        column = F.when(F.col("reason") == "bad_value", bad_column(schema))
        bad = parsed.filter(~F.col("accepted"))
        rejects.append(bad.select(F.lit(table).alias("table_name"), line_text("line").alias("line"), "reason", column.alias("column_name")))
    run.load("bronze", "load_rejects", lambda: reduce(DataFrame.unionAll, rejects))
    run.flush()
    return run.store.read("bronze", "load_rejects")


def bronze_from_store(run: Run) -> Bronze:
    """The bronze tables with all rows delivered since their snapshots."""
    return Bronze(**{t: run.store.read("bronze", t) for t in BRONZE_TABLES})


def load_silver(run: Run, bronze: Bronze, as_of: date = AS_OF, loaded_at: datetime = LOADED_AT) -> None:
    """Replace the six silver tables, each stamped with `loaded_at`, as one set.

    All six are written first and then made current by one commit record, so a failure leaves the
    previous silver tables readable and consistent with each other.
    """
    silver = build_silver(bronze, as_of, loaded_at).as_dict()
    for table, df in silver.items():
        run.stage("silver", table, lambda d=df: d)
    run.commit_staged()


def publish_gold(run: Run, as_of: date = AS_OF) -> None:
    """Write the dimensions, the fact and both reports, then make all five current together.

    The fact and the reports are built from the dimension versions just written (read back from
    their staged folders), so every key in them exists in the published dimensions. Nothing is
    published until all five are written: a failure leaves the previous gold tables in place,
    consistent with each other.
    """
    store = run.store
    silver = {t: store.read("silver", t) for t in BRONZE_TABLES}
    built: list[Keyed] = []

    def numbered(keyed: Keyed) -> DataFrame:
        built.append(keyed)
        return keyed.df

    customers_rec = run.stage(
        "gold",
        "dim_customers",
        lambda: numbered(dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])),
    )
    products_rec = run.stage(
        "gold", "dim_products", lambda: numbered(dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))
    )
    # The written dimensions are read back from here on, so their numbering can be freed.
    for keyed in built:
        keyed.release()
    spark = store.spark
    customers = Keyed(spark.read.parquet(customers_rec[3]), customers_rec[4])
    products = Keyed(spark.read.parquet(products_rec[3]), products_rec[4])
    # Sorting each written file by order date (no extra shuffle) lets Parquet row-group statistics
    # skip data for date-filtered analyses over the published fact.
    fact_rec = run.stage(
        "gold",
        "fact_sales",
        lambda: fact_sales(silver["crm_sales_details"], products, customers).sortWithinPartitions("order_date"),
    )
    star = Star(customers, products, spark.read.parquet(fact_rec[3]))
    run.stage("gold", "report_customers", lambda: reports.report_customers(star, as_of))
    run.stage("gold", "report_products", lambda: reports.report_products(star, as_of))
    run.commit_staged()


def star_from_gold(store: TableStore) -> Star:
    """The published star, read back from the gold tables with the dimensions' written row counts.

    Analyses over a large warehouse start here instead of rebuilding the star from bronze.
    """
    customers, rows_c = store.current("gold", "dim_customers") or (None, 0)
    products, rows_p = store.current("gold", "dim_products") or (None, 0)
    if customers is None or products is None:
        raise FileNotFoundError(f"no published star under {store.root}")
    return Star(
        Keyed(store.read("gold", "dim_customers"), rows_c),
        Keyed(store.read("gold", "dim_products"), rows_p),
        store.read("gold", "fact_sales"),
    )


def refresh_warehouse(
    spark: SparkSession,
    run: Run,
    source_dir: str,
    as_of: date = AS_OF,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """CSV extracts to bronze, silver, gold and reports; returns layer, table_name, row_count.

    Rerunning gives the same tables: every table is replaced from its inputs, never appended to.
    """
    run.store.create_layers(LAYERS)
    load_bronze(spark, run, source_dir)
    load_silver(run, bronze_from_store(run), as_of, loaded_at)
    publish_gold(run, as_of)
    return run.counts()


# Reference SQL of the rows each load writes, over the bronze tables.
def row_counts_sql(layer: str | None, tables: list[tuple[str, str]]) -> str:
    prefix = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {prefix}'{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t" for name, sql in tables
    )


SILVER_TABLE_SQL = [
    ("crm_cust_info", SILVER_CUSTOMERS_SQL),
    ("crm_prd_info", SILVER_PRODUCTS_SQL),
    ("crm_sales_details", SILVER_SALES_SQL),
    ("erp_loc_a101", SILVER_LOCATIONS_SQL),
    ("erp_cust_az12", SILVER_DEMOGRAPHICS_SQL),
    ("erp_px_cat_g1v2", SILVER_CATEGORIES_SQL),
]

GOLD_TABLE_SQL = [
    ("dim_customers", over_star("SELECT * FROM dim_customers")),
    ("dim_products", over_star("SELECT * FROM dim_products")),
    ("fact_sales", over_star("SELECT * FROM fact_sales")),
    ("report_customers", over_star("SELECT DISTINCT customer_key FROM fact_sales WHERE order_date IS NOT NULL")),
    ("report_products", over_star("SELECT DISTINCT product_key FROM fact_sales WHERE order_date IS NOT NULL")),
]

SILVER_LOAD_SQL = row_counts_sql(None, SILVER_TABLE_SQL)

GOLD_PUBLISH_SQL = row_counts_sql(None, GOLD_TABLE_SQL)


__all__ = [
    "LoadError",
    "Run",
    "new_run",
    "load_bronze",
    "load_silver",
    "publish_gold",
    "refresh_warehouse",
    "bronze_from_store",
    "star_from_gold",
]
