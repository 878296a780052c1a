"""Text cleaning expressions.

Spark's ``trim`` removes only the ASCII space and ``initcap`` capitalises after
spaces only, so both are rebuilt here from regular expressions that run inside
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: tab to carriage return, the four
# information separators, NEXT LINE and every Unicode space/line/paragraph separator.
WHITESPACE = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]"

_EDGE_WHITESPACE = rf"^{WHITESPACE}+|{WHITESPACE}+$"

# A run of letters or a run of anything else; title case capitalises letter runs.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spacing."""
    return F.regexp_replace(_col(col), _EDGE_WHITESPACE, "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each maximal letter run and lower-case the rest.

    ``o'neil-smith inc`` becomes ``O'Neil-Smith Inc`` and ``3m co`` becomes ``3M Co``,
    unlike ``initcap``.  Null stays null.
    """
    pieces = F.regexp_extract_all(_col(col), F.lit(_LETTER_RUNS), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
        ).otherwise(p),
    )
    return F.array_join(fixed, "")


def standardize_labels(col: Column | str, labels: list[str]) -> Column:
    """Map a value whose lower-case form equals a label's lower-case form to that label.

    Other values, including padded text and null, are returned unchanged.
    """
    c = _col(col)
    lowered = F.lower(c)
    out = None
    for label in labels:
        cond = lowered == label.lower()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return c if out is None else out.otherwise(c)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
