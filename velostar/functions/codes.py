"""Code standardization: raw source codes to readable labels.

Codes are compared after trimming spaces and upper-casing, so `' f'`, `'F'` and `'f '` all match `F`.
Anything unmapped, NULL and empty included, becomes the default label unless the caller keeps the
trimmed raw value instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label maps of the cleansing rules, keyed by trimmed upper-case code.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "n/a"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c, mapping: Mapping[str, str], default: str = UNKNOWN, keep_unmapped: bool = False) -> Column:
    """Map `upper(trim(c))` through `mapping`.

    Unmapped values give `default`, or with `keep_unmapped` the trimmed value in its own case; an
    empty or NULL value always gives `default`.
    """
    trimmed = F.trim(_col(c))
    key = F.upper(trimmed)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code, F.lit(label)) if expr is None else expr.when(key == code, F.lit(label)))
    fallback = F.when(trimmed.isNull() | (trimmed == ""), F.lit(default))
    fallback = fallback.otherwise(trimmed if keep_unmapped else F.lit(default))
    return fallback if expr is None else expr.otherwise(fallback)


def first_known(cols: Sequence, unknown: str = UNKNOWN) -> Column:
    """The first value that is neither NULL nor `unknown`; `unknown` when there is none.

    Only the leading columns are checked against `unknown`; the last source is taken as is when
    not NULL, which is how source precedence works for gender (CRM, then ERP).
    """
    parts = [F.nullif(_col(c), F.lit(unknown)) for c in cols[:-1]] + [_col(cols[-1])]
    return F.coalesce(*parts, F.lit(unknown))


def bucketize(c, bands: Sequence[tuple[object, str]], otherwise: str | None, null_label: str | None = None) -> Column:
    """Label a value by the first band whose upper bound it is strictly below.

    `bands` is a list of `(exclusive_upper_bound, label)`; values at or above every bound get
    `otherwise`, and NULL gets `null_label` (default: `otherwise`).
    """
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(otherwise if null_label is None else null_label))
    for bound, label in bands:
        expr = expr.when(x < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(otherwise))
