"""Bronze schemas and the extract files they come from.

Fields bind by position, so the order of each schema is the column order of its CSV file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", LongType()),
    ("cst_key", StringType()),
    ("cst_firstname", StringType()),
    ("cst_lastname", StringType()),
    ("cst_marital_status", StringType()),
    ("cst_gndr", StringType()),
    ("cst_create_date", DateType()),
)

CRM_PRD_INFO = _schema(
    ("prd_id", LongType()),
    ("prd_key", StringType()),
    ("prd_nm", StringType()),
    ("prd_cost", IntegerType()),
    ("prd_line", StringType()),
    ("prd_start_dt", TimestampNTZType()),
    ("prd_end_dt", TimestampNTZType()),
)

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", StringType()),
    ("sls_prd_key", StringType()),
    ("sls_cust_id", LongType()),
    ("sls_order_dt", IntegerType()),
    ("sls_ship_dt", IntegerType()),
    ("sls_due_dt", IntegerType()),
    ("sls_sales", IntegerType()),
    ("sls_quantity", IntegerType()),
    ("sls_price", IntegerType()),
)

ERP_LOC_A101 = _schema(("cid", StringType()), ("cntry", StringType()))

ERP_CUST_AZ12 = _schema(("cid", StringType()), ("bdate", DateType()), ("gen", StringType()))

ERP_PX_CAT_G1V2 = _schema(
    ("id", StringType()),
    ("cat", StringType()),
    ("subcat", StringType()),
    ("maintenance", StringType()),
)

# Bronze table name -> (extract file relative to the source folder, schema), in load order.
SOURCES: dict[str, tuple[str, StructType]] = {
    "crm_cust_info": ("source_crm/cust_info.csv", CRM_CUST_INFO),
    "crm_prd_info": ("source_crm/prd_info.csv", CRM_PRD_INFO),
    "crm_sales_details": ("source_crm/sales_details.csv", CRM_SALES_DETAILS),
    "erp_loc_a101": ("source_erp/loc_a101.csv", ERP_LOC_A101),
    "erp_cust_az12": ("source_erp/cust_az12.csv", ERP_CUST_AZ12),
    "erp_px_cat_g1v2": ("source_erp/px_cat_g1v2.csv", ERP_PX_CAT_G1V2),
}

BRONZE_TABLES = list(SOURCES)

# Extract file name -> bronze table it feeds.
FILE_TABLES = {path: table for table, (path, _) in SOURCES.items()}

EXTRACT_LINES_TABLE = "extract_lines"
