"""Silver layer: cleansed copies of the six bronze tables.

Each function maps one bronze table to its silver table in a single `select` over the raw columns,
so every rule reads the raw values (a repaired price is derived from the raw sales, not the repaired
one). Only the customer table changes its row count; only customers and products shuffle (for the
latest-revision filter and the version closing). Sales, the largest table, is a pure projection
that stays in the scan's stage.

The `*_SQL` constants state the same rules in plain SQL over the bronze tables; the tests compare
both on the shipped data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar import AS_OF, LOADED_AT
from velostar.functions import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    int_div,
    int_to_date,
    map_codes,
    null_after,
    product_category_id,
    product_number,
    strip_chars,
    strip_prefix,
)
from velostar.operators import close_versions, keep_latest
from velostar.sources.tables import Bronze


def load_stamp(loaded_at: datetime) -> F.Column:
    """The load time as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def revision_order() -> list[F.Column]:
    """Order of customer revisions: newest date first (NULL last), then the other columns."""
    return [
        F.col("cst_create_date").desc_nulls_last(),
        F.col("cst_key").asc_nulls_first(),
        F.col("cst_firstname").asc_nulls_first(),
        F.col("cst_lastname").asc_nulls_first(),
        F.col("cst_marital_status").asc_nulls_first(),
        F.col("cst_gndr").asc_nulls_first(),
    ]


def clean_customers(crm_cust_info: DataFrame, loaded_at: datetime = LOADED_AT) -> DataFrame:
    """Newest revision per customer id, names trimmed, marital status and gender labelled.

    The newest `cst_create_date` wins and a NULL date loses; ties are broken by the remaining raw
    columns so reruns are stable.
    """
    latest = keep_latest(crm_cust_info, ["cst_id"], revision_order())
    return latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        map_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_stamp(loaded_at).alias("dwh_create_date"),
    )


def clean_products(crm_prd_info: DataFrame, loaded_at: datetime = LOADED_AT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split product keys, fill missing costs, label lines and close each version at the next start.

    Versions are closed within the raw, unsplit key, so a product that moves to another category
    prefix keeps two open versions. The raw end date is ignored.
    """
    closed = close_versions(
        crm_prd_info,
        "prd_key",
        "prd_start_dt",
        "_closed_end",
        [
            F.col("prd_id").asc_nulls_first(),
            F.col("prd_nm").asc_nulls_first(),
            F.col("prd_cost").asc_nulls_first(),
            F.col("prd_line").asc_nulls_first(),
            F.col("prd_end_dt").asc_nulls_first(),
        ],
    )
    return closed.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        product_category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_closed_end").alias("prd_end_dt"),
        load_stamp(loaded_at).alias("dwh_create_date"),
        *keep,
    )


def repaired_sales(sales: F.Column, quantity: F.Column, price: F.Column) -> F.Column:
    """Sales becomes quantity * |price| when it is NULL, not positive or differs from that product.

    A comparison with a NULL operand does not count as a difference, so positive sales with a
    NULL quantity or price stays.
    """
    recomputed = quantity.cast("long") * F.abs(price.cast("long"))
    broken = sales.isNull() | (sales <= 0) | (sales.cast("long") != recomputed)
    return F.when(broken, recomputed).otherwise(sales).cast("int")


def repaired_price(sales: F.Column, quantity: F.Column, price: F.Column) -> F.Column:
    """A NULL or non-positive price becomes raw sales div quantity (truncated, NULL for 0)."""
    derived = int_div(sales, quantity)
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price).cast("int")


def clean_sales(crm_sales_details: DataFrame, loaded_at: datetime = LOADED_AT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the yyyyMMdd dates and repair amounts and prices; one row per input row.

    Columns named in `keep` (such as delivery ids) pass through after the silver columns.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales(s, q, p).alias("sls_sales"),
        q.cast("int").alias("sls_quantity"),
        repaired_price(s, q, p).alias("sls_price"),
        load_stamp(loaded_at).alias("dwh_create_date"),
        *keep,
    )


def clean_demographics(erp_cust_az12: DataFrame, as_of: date = AS_OF, loaded_at: datetime = LOADED_AT) -> DataFrame:
    """Strip the `NAS` id prefix, drop future birth dates and label gender."""
    return erp_cust_az12.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        map_codes("gen", ERP_GENDER).alias("gen"),
        load_stamp(loaded_at).alias("dwh_create_date"),
    )


def clean_locations(erp_loc_a101: DataFrame, loaded_at: datetime = LOADED_AT) -> DataFrame:
    """Remove dashes from ids and name countries; unknown names pass through trimmed."""
    return erp_loc_a101.select(
        strip_chars("cid", "-").alias("cid"),
        map_codes("cntry", COUNTRY, keep_unmapped=True).alias("cntry"),
        load_stamp(loaded_at).alias("dwh_create_date"),
    )


def clean_categories(erp_px_cat_g1v2: DataFrame, loaded_at: datetime = LOADED_AT) -> DataFrame:
    """Copy the category table unchanged, stamped with the load time."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", load_stamp(loaded_at).alias("dwh_create_date"))


@dataclass(frozen=True)
class Silver:
    """The six silver tables, keyed by their bronze names."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "crm_cust_info": self.crm_cust_info,
            "crm_prd_info": self.crm_prd_info,
            "crm_sales_details": self.crm_sales_details,
            "erp_loc_a101": self.erp_loc_a101,
            "erp_cust_az12": self.erp_cust_az12,
            "erp_px_cat_g1v2": self.erp_px_cat_g1v2,
        }


def build_silver(bronze: Bronze, as_of: date = AS_OF, loaded_at: datetime = LOADED_AT) -> Silver:
    """All six silver tables as lazy DataFrames."""
    return Silver(
        crm_cust_info=clean_customers(bronze.crm_cust_info, loaded_at),
        crm_prd_info=clean_products(bronze.crm_prd_info, loaded_at),
        crm_sales_details=clean_sales(bronze.crm_sales_details, loaded_at),
        erp_cust_az12=clean_demographics(bronze.erp_cust_az12, as_of, loaded_at),
        erp_loc_a101=clean_locations(bronze.erp_loc_a101, loaded_at),
        erp_px_cat_g1v2=clean_categories(bronze.erp_px_cat_g1v2, loaded_at),
    )


# Reference SQL of the silver rules over the bronze tables (as_of and loaded_at 2025-06-30).
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-06-30 00:00:00' AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) ranked
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                    prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
       ) AS DATE) - 1 AS prd_end_dt,
       TIMESTAMP '2025-06-30 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN regexp_full_match(CAST(sls_order_dt AS VARCHAR), '[0-9]{8}')
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN regexp_full_match(CAST(sls_ship_dt AS VARCHAR), '[0-9]{8}')
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN regexp_full_match(CAST(sls_due_dt AS VARCHAR), '[0-9]{8}')
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                      OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
                 ELSE sls_price END AS INTEGER) AS sls_price,
       TIMESTAMP '2025-06-30 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-06-30' THEN bdate END AS bdate,
       CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
       TIMESTAMP '2025-06-30 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '2025-06-30 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-06-30 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""
