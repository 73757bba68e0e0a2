"""Calendar arithmetic of the warehouse.

Differences count calendar boundaries, not elapsed time: January 31 to February 1 is one month, and
an age is the difference of the years, whether or not the birthday has passed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def years_between_calendar(start, end) -> Column:
    """year(end) - year(start), as an int."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def months_between_calendar(start, end) -> Column:
    """Calendar-month boundaries from `start` to `end`: 12 * years + month(end) - month(start)."""
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def int_to_date(c) -> Column:
    """A `yyyyMMdd` integer as a date; NULL for NULL, 0, other lengths and impossible dates.

    Validated with integer arithmetic (no string parsing): eight digits, a month from 1 to 12 and
    a day within that month. The date is built only for valid values, so nothing raises. The expression is
    short on purpose: Java runs a stage many times slower once its generated method is over 8,000 bytes long.
    """
    raw = _col(c).cast("long")
    upper = F.call_function("div", raw, F.lit(100))
    year = F.call_function("div", raw, F.lit(10000)).cast("int")
    month, day = (upper % 100).cast("int"), (raw % 100).cast("int")
    plausible = raw.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    valid = plausible & ((day <= 28) | (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))))
    return F.when(valid, F.make_date(year, month, day))


def null_after(c, limit) -> Column:
    """The date, or NULL when it lies after `limit` (no lower bound)."""
    x = _col(c)
    return F.when(x <= F.lit(limit), x)
