"""Text helpers: number formats, key alignment and null-tolerant concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_n(c) -> Column:
    """'N' format: thousands separated by ',', two decimals ('1,234,567.00')."""
    return F.format_number(_col(c), 2)


def format_n0(c) -> Column:
    """'N0' format: thousands separated by ',', no decimals ('1,234,567')."""
    return F.format_number(_col(c), 0)


def decimal_label(hundredths, suffix: str = "") -> Column:
    """Write an integer count of hundredths as a number with at most two decimals.

    Trailing zeros and a bare point are dropped (1250 gives '12.5', 700 gives '7'); NULL gives an
    empty number, so only the suffix remains.
    """
    h = _col(hundredths).cast("long")
    a = F.abs(h)
    whole = (a - a % 100) / 100
    frac = a % 100
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    whole_txt = whole.cast("long").cast("string")
    frac_txt = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("long").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    number = F.concat(sign, whole_txt, frac_txt)
    return F.concat(F.coalesce(number, F.lit("")), F.lit(suffix))


def strip_prefix(c, prefix: str) -> Column:
    """Remove one leading `prefix`, matched in any letter case; other values pass unchanged."""
    x = _col(c)
    return F.when(F.upper(x).startswith(prefix.upper()), F.substring(x, len(prefix) + 1, 1 << 30)).otherwise(x)


def strip_chars(c, chars: str) -> Column:
    """Remove every occurrence of each character in `chars`."""
    return F.translate(_col(c), chars, "")


def join_key(c) -> Column:
    """Business-key form for joins: trailing spaces dropped, letters upper-cased."""
    return F.upper(F.rtrim(_col(c)))


def concat_blank(*cols, sep: str = " ") -> Column:
    """Concatenate with `sep`, reading NULL parts as empty text (so two NULLs give `sep`)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(_col(c), F.lit("")))
    return F.concat(*parts)


def product_category_id(key) -> Column:
    """Category id of a raw product key: its first five characters with '-' turned into '_'."""
    return F.replace(F.substring(_col(key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(key) -> Column:
    """Product number of a raw product key: everything from the seventh character (empty if shorter)."""
    return F.substring(_col(key), 7, 1 << 30)
