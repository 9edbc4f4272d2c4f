"""Number parsing for registry quantities: comma-grouped text to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from credlake.functions.text import col_

QUANTITY = "decimal(38,6)"


def parse_decimal(c: Column | str) -> Column:
    """Commas removed, outer spaces ignored, parsed as decimal(38,6); junk is NULL."""
    t = F.trim(F.regexp_replace(col_(c), ",", ""))
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast(QUANTITY))


def parse_integer(c: Column | str) -> Column:
    """Commas removed, whole numbers only, as bigint; anything else is NULL."""
    t = F.trim(F.regexp_replace(col_(c), ",", ""))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))
