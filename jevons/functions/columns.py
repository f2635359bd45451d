"""Column expressions: parsing landed text, log-space price arithmetic and index rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a price-file date: year-month-day with a dash, with a slash, or with a
# time of day that is discarded. Month and day take one or two digits.
DASHED_DATE = r"^\d{4}-\d{1,2}-\d{1,2}\z"
SLASHED_DATE = r"^\d{4}/\d{1,2}/\d{1,2}\z"
DATE_AND_TIME = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"

# A decimal number with optional sign and fraction between Unicode white space, and one above 0. Each is
# matched in one go: these run once or more for every landed line.
DECIMAL_TEXT = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"
POSITIVE_TEXT = r"(?U)^\s*\+?(?=[0-9.]*[1-9])(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Parse a landed date string; NULL unless it is a real date in one of the accepted forms."""
    c = _col(c)
    return (
        F.when(c.rlike(DASHED_DATE), c.try_cast("date"))
        .when(c.rlike(SLASHED_DATE), F.replace(c, F.lit("/"), F.lit("-")).try_cast("date"))
        .when(c.rlike(DATE_AND_TIME), c.try_cast("timestamp_ntz").cast("date"))
    )


def trim_ws(c) -> Column:
    """Trim Unicode white space (U+3000 included) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_price(c, precision: int = 12, scale: int = 2) -> Column:
    """The price written in ``c`` as a decimal, NULL when it is not a plain decimal number."""
    number = F.regexp_extract(_col(c), DECIMAL_TEXT, 1)  # empty, and so no decimal, for any other text
    return number.try_cast("decimal(38,10)").try_cast(f"decimal({precision},{scale})")


def is_positive_number(c) -> Column:
    """Whether ``c`` is written as a plain decimal number above 0, however small or large."""
    return F.coalesce(_col(c).rlike(POSITIVE_TEXT), F.lit(False))


def round4(c) -> Column:
    """Round half to even at four decimals the way NumPy does: rint(x * 1e4) / 1e4."""
    return F.rint(_col(c) * F.lit(1e4)) / F.lit(1e4)


def unix_day(ts) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an instant, independent of session time zone."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")

