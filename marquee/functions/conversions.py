"""Scalar conversions from bronze text and numbers to silver types.

All conversions use the ``try_`` forms so that a bad value becomes NULL
instead of failing the job under ANSI mode, and none invents a value:
NaN, infinities and out-of-range numbers become NULL rather than 0 or a
saturated bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict calendar date: four-digit year, two-digit month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_string(c: Column | str) -> Column:
    """Integral ids as decimal text (NULL stays NULL)."""
    return _col(c).cast("string")


def cast_double(c: Column | str) -> Column:
    """Money columns as DOUBLE; zero stays zero."""
    return _col(c).try_cast("double")


def cast_float(c: Column | str) -> Column:
    """Scores as the nearest FLOAT."""
    return _col(c).try_cast("float")


def cast_int(c: Column | str) -> Column:
    """Counts and minutes as INT, truncated toward zero.

    Going through DOUBLE first accepts text such as ``'162.0'``; a value that
    is not finite or does not fit 32 bits becomes NULL.
    """
    return _col(c).try_cast("double").try_cast("int")


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to DATE, only for a real date written exactly as ``yyyy-MM-dd``.

    Unpadded parts, other layouts, empty text and impossible dates such as
    ``2009-02-30`` become NULL.
    """
    c = _col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)


def release_year(c: Column | str) -> Column:
    """Calendar year of a DATE column as INT."""
    return F.year(_col(c)).cast("int")


def utc_day(col: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_micros({col}) / 86400000000)))")
