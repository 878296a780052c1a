"""Display formats for KPI values.

``format_number`` rounds half-to-even, so it is used for every unit; thousands
separators are removed where the unit shows none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_value(value: Column | str, unit: Column | str) -> Column:
    """'$1,234.50' for currency, '12.34%' for percentage, '1,234' for count, else 4 places."""
    v = F.col(value) if isinstance(value, str) else value
    u = F.col(unit) if isinstance(unit, str) else unit
    plain2 = F.regexp_replace(F.format_number(v, 2), ",", "")
    plain4 = F.regexp_replace(F.format_number(v, 4), ",", "")
    out = (
        F.when(u == "currency", F.concat(F.lit("$"), F.format_number(v, 2)))
        .when(u == "percentage", F.concat(plain2, F.lit("%")))
        .when(u == "count", F.format_number(v, 0))
        .otherwise(plain4)
    )
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(out)
