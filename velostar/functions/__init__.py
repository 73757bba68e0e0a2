"""Column expressions: integer arithmetic, calendar differences, code maps and number formats.

All helpers return `pyspark.sql.Column` objects built from JVM-side built-ins, so they stay inside
whole-stage code generation.
"""

from velostar.functions.arith import (
    int_div,
    int_avg,
    round_half_away,
    round_half_away_units,
    guarded_div,
)
from velostar.functions.dates import (
    months_between_calendar,
    years_between_calendar,
    int_to_date,
    null_after,
)
from velostar.functions.codes import (
    map_codes,
    MARITAL_STATUS,
    CRM_GENDER,
    ERP_GENDER,
    PRODUCT_LINE,
    COUNTRY,
    first_known,
    bucketize,
)
from velostar.functions.text import (
    format_n,
    format_n0,
    decimal_label,
    strip_prefix,
    strip_chars,
    join_key,
    concat_blank,
    product_category_id,
    product_number,
)

__all__ = [
    "int_div",
    "int_avg",
    "round_half_away",
    "round_half_away_units",
    "guarded_div",
    "months_between_calendar",
    "years_between_calendar",
    "int_to_date",
    "null_after",
    "map_codes",
    "MARITAL_STATUS",
    "CRM_GENDER",
    "ERP_GENDER",
    "PRODUCT_LINE",
    "COUNTRY",
    "first_known",
    "bucketize",
    "format_n",
    "format_n0",
    "decimal_label",
    "strip_prefix",
    "strip_chars",
    "join_key",
    "concat_blank",
    "product_category_id",
    "product_number",
]
