"""A lasting register of surrogate keys for customers and products.

The dimensions number their rows anew in each build, so a new customer can shift the keys of all
others. The register gives each business key one number for good: loads add only the business keys that
are not in it yet, behind the highest key. Facts stored with registered keys stay valid.

Every addition is a partition of its own, named by the highest key before it. A stopped addition that is
run again replaces its own partition; a finished one finds nothing new. Only one session may add at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.text import join_key, product_number
from velostar.operators import lookup_join, with_surrogate_key
from velostar.plans.deliveries import CUSTOMERS_FILE, PRODUCTS_FILE
from velostar.sources.extracts import parse_lines, typed_rows, typed_rows_sql
from velostar.sources.store import TableStore

REGISTER = ("gold", "key_register")


def registered_keys(store: TableStore, dimension: str | None = None) -> DataFrame:
    """`dimension`, `business_key`, its `surrogate_key` and `first_batch_id`, the delivery that brought it."""
    keys = store.read(*REGISTER).select("dimension", "business_key", "surrogate_key", "first_batch_id")
    return keys if dimension is None else keys.filter(F.col("dimension") == dimension)


def register_keys(store: TableStore, dimension: str, loads: DataFrame) -> int:
    """Give a key to every business key of `loads` that has none; returns how many are new.

    `loads` has `business_key`, the load it came with (`received_at` and `batch_id`, NULL for the snapshot),
    and `place`, which orders the new keys of one load. Several loads at once get the same keys as one after another.
    """
    load = ["received_at", "batch_id"]
    rows = loads.filter(F.col("business_key").isNotNull())
    rows = rows.groupBy("business_key", *load).agg(F.min("place").alias("place"))
    highest = 0
    if store.read_deliveries(*REGISTER, by="after") is not None:
        known = registered_keys(store, dimension)
        highest = known.agg(F.coalesce(F.max("surrogate_key"), F.lit(0))).first()[0]
        rows = rows.join(known.select("business_key"), "business_key", "left_anti")
    # NULL comes first in the order of structs, so the snapshot precedes the deliveries.
    first = rows.groupBy("business_key").agg(F.min(F.struct(*load, "place")).alias("first")).select("business_key", "first.*")
    new = with_surrogate_key(first, "nth", [F.col(c).asc_nulls_first() for c in (*load, "place", "business_key")])
    if new.rows:
        added = new.df.select(
            F.lit(dimension).alias("dimension"),
            F.lit(highest).cast("long").alias("after"),
            "business_key",
            (F.col("nth") + highest).alias("surrogate_key"),
            F.col("batch_id").cast("long").alias("first_batch_id"),
        )
        store.write_deliveries(added, *REGISTER, by=["dimension", "after"])
    return new.rows


def _register(store: TableStore, customers: DataFrame, products: DataFrame) -> None:
    ids = customers.select(F.col("cst_id").cast("string").alias("business_key"), "received_at", "batch_id", F.col("cst_id").alias("place"))
    register_keys(store, "customer", ids)
    number = join_key(product_number("prd_key")).alias("business_key")
    register_keys(store, "product", products.select(number, "received_at", "batch_id", F.col("prd_start_dt").alias("place")))


def register_snapshot(store: TableStore, crm_cust_info: DataFrame, crm_prd_info: DataFrame) -> None:
    """Register the customers and products of the raw snapshot tables."""
    load = {"received_at": F.lit(None).cast("timestamp_ntz"), "batch_id": F.lit(None).cast("long")}
    _register(store, crm_cust_info.withColumns(load), crm_prd_info.withColumns(load))


def register_deliveries(store: TableStore, lines: DataFrame) -> None:
    """Register the customers and products of all accepted lines, in the order in which their files arrived."""
    parsed = parse_lines(lines.filter(F.col("file_name").isin(CUSTOMERS_FILE, PRODUCTS_FILE)))
    arrivals = lines.groupBy("file_name", "batch_id").agg(F.min("received_at").alias("received_at"))

    def rows(file_name: str) -> DataFrame:
        arrived = arrivals.filter(F.col("file_name") == file_name).drop("file_name")
        return typed_rows(parsed, file_name, keep=("batch_id",)).join(arrived, "batch_id")

    _register(store, rows(CUSTOMERS_FILE), rows(PRODUCTS_FILE))


def with_lasting_key(store: TableStore, rows: DataFrame, dimension: str, business_key: str, name: str) -> DataFrame:
    """`rows` with the registered key of their column `business_key` as column `name`, NULL where there is none."""
    keys = registered_keys(store, dimension).select(F.col("business_key").alias("_registered"), F.col("surrogate_key").alias(name))
    keyed = rows.drop(name).withColumn("_business_key", join_key(F.col(business_key).cast("string")))
    return lookup_join(keyed, keys, "_business_key", "_registered").drop("_business_key", "_registered")


SURROGATE_KEY_REGISTER_SQL = f"""
WITH arrivals AS (SELECT file_name, batch_id, min(received_at) AS arrived FROM extract_lines GROUP BY ALL),
loaded AS (
    SELECT 'customer' AS dimension, CAST(cst_id AS VARCHAR) AS business_key, cst_id AS id, NULL::TIMESTAMP AS start,
           NULL::TIMESTAMP AS arrived, NULL::BIGINT AS batch_id
    FROM crm_cust_info
    UNION ALL
    SELECT 'customer', CAST(cst_id AS VARCHAR), cst_id, NULL, arrived, batch_id
    FROM ({typed_rows_sql(CUSTOMERS_FILE, False)}) d JOIN arrivals USING (batch_id) WHERE file_name = '{CUSTOMERS_FILE}'
    UNION ALL
    SELECT 'product', upper(rtrim(substr(prd_key, 7), ' ')), NULL, prd_start_dt, NULL, NULL
    FROM crm_prd_info
    UNION ALL
    SELECT 'product', upper(rtrim(substr(prd_key, 7), ' ')), NULL, prd_start_dt, arrived, batch_id
    FROM ({typed_rows_sql(PRODUCTS_FILE, False)}) d JOIN arrivals USING (batch_id) WHERE file_name = '{PRODUCTS_FILE}'
),
per_load AS (
    SELECT dimension, business_key, id, arrived, batch_id, min(start) AS start
    FROM loaded WHERE business_key IS NOT NULL GROUP BY ALL
),
first_load AS (
    SELECT * FROM per_load
    QUALIFY row_number() OVER (PARTITION BY dimension, business_key ORDER BY arrived NULLS FIRST, batch_id NULLS FIRST) = 1
)
SELECT dimension, business_key, row_number() OVER (
           PARTITION BY dimension
           ORDER BY arrived NULLS FIRST, batch_id NULLS FIRST, start NULLS FIRST, id NULLS FIRST, business_key
       ) AS surrogate_key, batch_id AS first_batch_id
FROM first_load
"""
