"""Business identifiers: a prefix and a zero-padded number, as the source systems issue them.

``format_string`` is used rather than ``lpad``, because ``lpad`` truncates a number
longer than the width while the identifier must keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier layouts of the star: prefix and digits after it.
ID_FORMATS = {
    "product_id": ("PRD-", 7),
    "customer_id": ("CUST-", 9),
    "employee_id": ("EMP-", 7),
    "order_id": ("ORD-", 10),
}


def business_id(key: Column | str, prefix: str, digits: int) -> Column:
    """``prefix`` followed by ``key`` zero-padded to ``digits`` digits ('PRD-0000042')."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.isNotNull(), F.format_string(f"{prefix}%0{digits}d", k.cast("long")))


def id_matches_key(id_col: Column | str, key: Column | str, kind: str) -> Column:
    """True when an identifier is exactly the standard form of its key (null when either is null)."""
    prefix, digits = ID_FORMATS[kind]
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    return i == business_id(key, prefix, digits)
