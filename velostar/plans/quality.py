"""Data-quality checks on the bronze tables, run before the silver load.

Eight kinds of check cover twenty-two uses: repeated or missing keys, padded text, value domains,
missing or negative cost, dates out of order, inconsistent amounts, future birth dates and a
preview of the cleansing rules. Each check returns the offending rows. The scorecard counts every
check's rows with one aggregation pass per table (the key checks need one grouped pass each)
instead of materializing all twenty-two results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar import AS_OF
from velostar.functions import COUNTRY, ERP_GENDER, map_codes, strip_chars, strip_prefix
from velostar.sources.tables import Bronze

SALES_COLUMNS = [
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]


def _key_checks(b: Bronze) -> list[tuple[str, str, DataFrame, Column]]:
    """(table, key column, table, key expression as text) for the four key checks."""
    return [
        ("crm_cust_info", "cst_id", b.crm_cust_info, F.col("cst_id").cast("string")),
        ("crm_prd_info", "prd_id", b.crm_prd_info, F.col("prd_id").cast("string")),
        ("erp_cust_az12", "cid", b.erp_cust_az12, F.col("cid")),
        ("erp_loc_a101", "cid", b.erp_loc_a101, strip_chars("cid", "-")),
    ]


def key_violations(df: DataFrame, key: Column) -> DataFrame:
    """Key values on more than one row, and the NULL key if present, with their row counts."""
    counts = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | F.col("key_value").isNull())


def dq_key_violations(b: Bronze) -> DataFrame:
    parts = [
        key_violations(df, key).select(F.lit(t).alias("table_name"), "key_value", "row_count")
        for t, _, df, key in _key_checks(b)
    ]
    return _union(parts)


def _untrimmed_checks(b: Bronze) -> list[tuple[str, str, DataFrame]]:
    return [
        ("crm_cust_info", "cst_firstname", b.crm_cust_info),
        ("crm_prd_info", "prd_nm", b.crm_prd_info),
        ("erp_cust_az12", "gen", b.erp_cust_az12),
        ("erp_loc_a101", "cntry", b.erp_loc_a101),
    ]


def _padded(c: Column) -> Column:
    return c.isNotNull() & (c.startswith(" ") | c.endswith(" "))


def untrimmed(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value starts or ends with a space, flagging each side."""
    c = F.col(column)
    return df.filter(_padded(c)).select(
        c.alias("value"), c.startswith(" ").alias("has_leading"), c.endswith(" ").alias("has_trailing")
    )


def dq_untrimmed(b: Bronze) -> DataFrame:
    parts = [
        untrimmed(df, col).select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "*")
        for t, col, df in _untrimmed_checks(b)
    ]
    return _union(parts)


def _domain_checks(b: Bronze) -> list[tuple[str, str, DataFrame, Column]]:
    return [
        ("crm_cust_info", "cst_marital_status", b.crm_cust_info, F.col("cst_marital_status")),
        ("crm_prd_info", "cat_id", b.crm_prd_info, F.substring("prd_key", 1, 5)),
        ("crm_prd_info", "prd_line", b.crm_prd_info, F.col("prd_line")),
        ("erp_cust_az12", "gen", b.erp_cust_az12, F.col("gen")),
        ("erp_loc_a101", "cntry", b.erp_loc_a101, F.col("cntry")),
    ]


def dq_value_domain(b: Bronze) -> DataFrame:
    """Distinct raw values of five coded columns; NULL is one value."""
    parts = [
        df.select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), expr.alias("value")).distinct()
        for t, col, df, expr in _domain_checks(b)
    ]
    return _union(parts)


def _cost_broken() -> Column:
    return F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)


def dq_null_or_negative(b: Bronze) -> DataFrame:
    """Product versions whose cost is missing or negative, all columns as stored."""
    return b.crm_prd_info.filter(_cost_broken())


def _product_dates_broken() -> Column:
    return F.col("prd_start_dt") > F.col("prd_end_dt")


def dq_product_date_order(b: Bronze) -> DataFrame:
    """Product versions that start after their raw end."""
    return b.crm_prd_info.filter(_product_dates_broken())


def _sales_dates_broken() -> Column:
    return (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_ship_dt") > F.col("sls_due_dt"))


def dq_sales_date_order(b: Bronze) -> DataFrame:
    """Order lines whose raw yyyyMMdd order, ship and due integers are out of sequence."""
    return b.crm_sales_details.filter(_sales_dates_broken())


def _amounts_broken() -> Column:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    missing = s.isNull() | q.isNull() | p.isNull()
    not_positive = (s <= 0) | (q <= 0) | (p <= 0)
    differs = s.cast("long") != q.cast("long") * p.cast("long")
    return missing | not_positive | differs


def dq_sales_consistency(b: Bronze) -> DataFrame:
    """Distinct order lines with missing, non-positive or inconsistent amounts, sorted by them."""
    return (
        b.crm_sales_details.filter(_amounts_broken())
        .distinct()
        .orderBy(
            F.col("sls_sales").asc_nulls_first(),
            F.col("sls_quantity").asc_nulls_first(),
            F.col("sls_price").asc_nulls_first(),
        )
    )


def dq_future_dates(b: Bronze, as_of: date = AS_OF) -> DataFrame:
    """Distinct birth dates after `as_of`."""
    return b.erp_cust_az12.filter(F.col("bdate") > F.lit(as_of)).select("bdate").distinct()


def _preview_uses(b: Bronze) -> list[tuple[str, str, DataFrame, Column, bool]]:
    """(table, column, table, cleansing rule, distinct values only) for the four previews."""
    return [
        ("erp_cust_az12", "cid", b.erp_cust_az12, strip_prefix("cid", "NAS"), False),
        ("erp_loc_a101", "cid", b.erp_loc_a101, strip_chars("cid", "-"), False),
        ("erp_cust_az12", "gen", b.erp_cust_az12, map_codes("gen", ERP_GENDER), True),
        ("erp_loc_a101", "cntry", b.erp_loc_a101, map_codes("cntry", COUNTRY, keep_unmapped=True), True),
    ]


def preview_rule(df: DataFrame, column: str, rule: Column, distinct: bool) -> DataFrame:
    """Raw values of `column` beside `rule` applied to them, per row or per distinct raw value."""
    raw = df.select(column)
    if distinct:
        raw = raw.distinct()
    return raw.select(F.col(column).alias("raw_value"), rule.alias("clean_value"))


def dq_rule_preview(b: Bronze) -> DataFrame:
    parts = [
        preview_rule(df, col, rule, distinct).select(
            F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "raw_value", "clean_value"
        )
        for t, col, df, rule, distinct in _preview_uses(b)
    ]
    return _union(parts)


def dq_check_summary(b: Bronze, as_of: date = AS_OF) -> DataFrame:
    """Rows returned by each of the twenty-two checks, as a scorecard keyed by check id."""
    rows: list[DataFrame] = []

    for t, col, df, key in _key_checks(b):
        counted = key_violations(df, key).agg(F.count(F.lit(1)).alias("violations"))
        rows.append(counted.select(F.lit(f"{t}.key.{col}").alias("check_id"), F.lit(t).alias("table_name"), "violations"))

    def domain_count(expr: Column) -> Column:
        return F.count_distinct(expr) + F.coalesce(F.max(F.when(expr.isNull(), 1).otherwise(0)), F.lit(0))

    per_table: dict[str, list[tuple[str, Column]]] = {
        "crm_cust_info": [
            ("crm_cust_info.untrimmed.cst_firstname", F.count(F.when(_padded(F.col("cst_firstname")), 1))),
            ("crm_cust_info.domain.cst_marital_status", domain_count(F.col("cst_marital_status"))),
        ],
        "crm_prd_info": [
            ("crm_prd_info.untrimmed.prd_nm", F.count(F.when(_padded(F.col("prd_nm")), 1))),
            ("crm_prd_info.domain.cat_id", domain_count(F.substring("prd_key", 1, 5))),
            ("crm_prd_info.domain.prd_line", domain_count(F.col("prd_line"))),
            ("crm_prd_info.cost.prd_cost", F.count(F.when(_cost_broken(), 1))),
            ("crm_prd_info.date_order.dates", F.count(F.when(_product_dates_broken(), 1))),
        ],
        "crm_sales_details": [
            ("crm_sales_details.date_order.dates", F.count(F.when(_sales_dates_broken(), 1))),
            (
                "crm_sales_details.consistency.amounts",
                F.count_distinct(F.when(_amounts_broken(), F.struct(*[F.col(c) for c in SALES_COLUMNS]))),
            ),
        ],
        "erp_cust_az12": [
            ("erp_cust_az12.untrimmed.gen", F.count(F.when(_padded(F.col("gen")), 1))),
            ("erp_cust_az12.domain.gen", domain_count(F.col("gen"))),
            ("erp_cust_az12.future.bdate", F.count_distinct(F.when(F.col("bdate") > F.lit(as_of), F.col("bdate")))),
            ("erp_cust_az12.preview.cid", F.count(F.lit(1))),
            ("erp_cust_az12.preview.gen", domain_count(F.col("gen"))),
        ],
        "erp_loc_a101": [
            ("erp_loc_a101.untrimmed.cntry", F.count(F.when(_padded(F.col("cntry")), 1))),
            ("erp_loc_a101.domain.cntry", domain_count(F.col("cntry"))),
            ("erp_loc_a101.preview.cid", F.count(F.lit(1))),
            ("erp_loc_a101.preview.cntry", domain_count(F.col("cntry"))),
        ],
    }
    tables = b.as_dict()
    for t, checks in per_table.items():
        agg = tables[t].agg(*[c.cast("long").alias(f"c{i}") for i, (_, c) in enumerate(checks)])
        rows.append(
            agg.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(cid).alias("check_id"), F.lit(t).alias("table_name"), F.col(f"c{i}").alias("violations")
                            )
                            for i, (cid, _) in enumerate(checks)
                        ]
                    )
                )
            )
        )
    return _union(rows).select("check_id", "table_name", F.col("violations").cast("long").alias("violations"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL over the bronze tables (as_of 2025-06-30).
DQ_KEY_VIOLATIONS_SQL = """
SELECT 'crm_cust_info' AS table_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), count(*) FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
UNION ALL
SELECT 'erp_cust_az12', cid, count(*) FROM erp_cust_az12 GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
UNION ALL
SELECT 'erp_loc_a101', replace(cid, '-', ''), count(*) FROM erp_loc_a101 GROUP BY replace(cid, '-', '')
HAVING count(*) > 1 OR replace(cid, '-', '') IS NULL
"""

DQ_UNTRIMMED_SQL = """
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value,
       starts_with(cst_firstname, ' ') AS has_leading, ends_with(cst_firstname, ' ') AS has_trailing
FROM crm_cust_info WHERE starts_with(cst_firstname, ' ') OR ends_with(cst_firstname, ' ')
UNION ALL
SELECT 'crm_prd_info', 'prd_nm', prd_nm, starts_with(prd_nm, ' '), ends_with(prd_nm, ' ')
FROM crm_prd_info WHERE starts_with(prd_nm, ' ') OR ends_with(prd_nm, ' ')
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen, starts_with(gen, ' '), ends_with(gen, ' ')
FROM erp_cust_az12 WHERE starts_with(gen, ' ') OR ends_with(gen, ' ')
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry, starts_with(cntry, ' '), ends_with(cntry, ' ')
FROM erp_loc_a101 WHERE starts_with(cntry, ' ') OR ends_with(cntry, ' ')
"""

DQ_VALUE_DOMAIN_SQL = """
SELECT DISTINCT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value
FROM crm_cust_info
UNION ALL SELECT DISTINCT 'crm_prd_info', 'cat_id', substr(prd_key, 1, 5) FROM crm_prd_info
UNION ALL SELECT DISTINCT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
UNION ALL SELECT DISTINCT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
UNION ALL SELECT DISTINCT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
"""

DQ_NULL_OR_NEGATIVE_SQL = "SELECT * FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

DQ_PRODUCT_DATE_ORDER_SQL = "SELECT * FROM crm_prd_info WHERE prd_start_dt > prd_end_dt"

DQ_SALES_DATE_ORDER_SQL = (
    "SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_ship_dt > sls_due_dt"
)

_AMOUNTS_BROKEN_SQL = (
    "sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL "
    "OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 "
    "OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)"
)

DQ_SALES_CONSISTENCY_SQL = (
    "SELECT DISTINCT * FROM crm_sales_details WHERE " + _AMOUNTS_BROKEN_SQL + " "
    "ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"
)

DQ_FUTURE_DATES_SQL = "SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate > DATE '2025-06-30'"

_GEN_RULE_SQL = (
    "CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' "
    "WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END"
)

_CNTRY_RULE_SQL = (
    "CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany' "
    "WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States' "
    "WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a' ELSE trim(cntry, ' ') END"
)

DQ_RULE_PREVIEW_SQL = f"""
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, cid AS raw_value,
       CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS clean_value
FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', 'cid', cid, replace(cid, '-', '') FROM erp_loc_a101
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, {_GEN_RULE_SQL} FROM (SELECT DISTINCT gen FROM erp_cust_az12) g
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, {_CNTRY_RULE_SQL} FROM (SELECT DISTINCT cntry FROM erp_loc_a101) c
"""


def _count_rows(check_id: str, table: str, sql: str) -> str:
    return f"SELECT '{check_id}' AS check_id, '{table}' AS table_name, CAST((SELECT count(*) FROM ({sql}) x) AS BIGINT) AS violations"


DQ_CHECK_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        _count_rows(f"{t}.key.{c}", t, f"SELECT * FROM ({DQ_KEY_VIOLATIONS_SQL}) k WHERE table_name = '{t}'")
        for t, c in [("crm_cust_info", "cst_id"), ("crm_prd_info", "prd_id"), ("erp_cust_az12", "cid"), ("erp_loc_a101", "cid")]
    ]
    + [
        _count_rows(f"{t}.untrimmed.{c}", t, f"SELECT * FROM ({DQ_UNTRIMMED_SQL}) u WHERE table_name = '{t}'")
        for t, c in [("crm_cust_info", "cst_firstname"), ("crm_prd_info", "prd_nm"), ("erp_cust_az12", "gen"), ("erp_loc_a101", "cntry")]
    ]
    + [
        _count_rows(
            f"{t}.domain.{c}", t, f"SELECT * FROM ({DQ_VALUE_DOMAIN_SQL}) d WHERE table_name = '{t}' AND column_name = '{c}'"
        )
        for t, c in [
            ("crm_cust_info", "cst_marital_status"),
            ("crm_prd_info", "cat_id"),
            ("crm_prd_info", "prd_line"),
            ("erp_cust_az12", "gen"),
            ("erp_loc_a101", "cntry"),
        ]
    ]
    + [
        _count_rows("crm_prd_info.cost.prd_cost", "crm_prd_info", DQ_NULL_OR_NEGATIVE_SQL),
        _count_rows("crm_prd_info.date_order.dates", "crm_prd_info", DQ_PRODUCT_DATE_ORDER_SQL),
        _count_rows("crm_sales_details.date_order.dates", "crm_sales_details", DQ_SALES_DATE_ORDER_SQL),
        _count_rows(
            "crm_sales_details.consistency.amounts",
            "crm_sales_details",
            "SELECT DISTINCT * FROM crm_sales_details WHERE " + _AMOUNTS_BROKEN_SQL,
        ),
        _count_rows("erp_cust_az12.future.bdate", "erp_cust_az12", DQ_FUTURE_DATES_SQL),
    ]
    + [
        _count_rows(
            f"{t}.preview.{c}", t, f"SELECT * FROM ({DQ_RULE_PREVIEW_SQL}) p WHERE table_name = '{t}' AND column_name = '{c}'"
        )
        for t, c in [("erp_cust_az12", "cid"), ("erp_loc_a101", "cid"), ("erp_cust_az12", "gen"), ("erp_loc_a101", "cntry")]
    ]
)
