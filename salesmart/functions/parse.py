"""Parsing of text columns as the source systems export them.

Every parser returns null for text it does not accept instead of failing, except
:func:`strict_iso_date`, which fails the job, because a calendar row without a
date is a broken load rather than a dirty value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.text import strip_ws

# A plain decimal number: optional minus sign, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# An integer, also written with a zero fraction such as '7.0'.
INTEGER_TEXT = r"^-?[0-9]+(\.0+)?\z"
# An ISO calendar date.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Flag texts that mean false once trimmed and lower-cased; everything else is true.
FALSE_FLAGS = ["false", "f", "no", "n", "0"]


def parse_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Read money or a fraction as ``decimal(precision, scale)``; other text is null."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(DecimalType(precision, scale)))


def parse_integer(col: Column | str) -> Column:
    """Read an integer as bigint; '7.0' is 7 while '2.5', 'N/A' and text are null."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_TEXT), F.regexp_extract(c, r"^(-?[0-9]+)", 1).try_cast("bigint"))


def parse_flag(col: Column | str) -> Column:
    """False exactly for 'false', 'f', 'no', 'n' or '0' (trimmed, any case); else true.

    Null and empty text are true, as a missing flag was true in the source system.
    """
    c = _col(col)
    return F.when(F.lower(strip_ws(c)).isin(FALSE_FLAGS), F.lit(False)).otherwise(F.lit(True))


def parse_iso_date(col: Column | str) -> Column:
    """Read an ISO date; other text ('N/A', '31/02/2023', empty) is null."""
    c = _col(col)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def strict_iso_date(col: Column | str, what: str) -> Column:
    """Read an ISO date and fail the job on a value that does not parse."""
    c = _col(col)
    parsed = parse_iso_date(c)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), F.coalesce(c, F.lit("null")))).cast("date"),
    ).otherwise(parsed)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
