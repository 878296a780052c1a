"""Column helpers shared by every job: parsing, text, rounding, ratios, formats."""

from salesmart.functions.numeric import as_double, ratio, round_half_even, pct
from salesmart.functions.parse import (
    parse_decimal,
    parse_flag,
    parse_integer,
    parse_iso_date,
    strict_iso_date,
)
from salesmart.functions.text import standardize_labels, strip_ws, title_case

__all__ = [
    "as_double",
    "parse_decimal",
    "parse_flag",
    "parse_integer",
    "parse_iso_date",
    "pct",
    "ratio",
    "round_half_even",
    "standardize_labels",
    "strict_iso_date",
    "strip_ws",
    "title_case",
]
