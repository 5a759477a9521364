"""Short codes for dispatching bases.

A base number is a letter followed by digits (``B02884``).  Its code takes
n = the integer after the first character: the prefix is ``s/`` when 7
divides n, else ``a/`` when 3 does, else ``e/``; then n in lower-case hex,
zero-padded to at least three digits and never cut (``B05000`` -> ``e/1388``).

Built from native expressions, so it runs inside whole-stage codegen; a NULL
base or a non-integer remainder gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmetrics.functions.columns import col_of


def base_number_value(base: str | Column) -> Column:
    """The integer after the first character of the trimmed base number."""
    rest = F.substring(F.trim(col_of(base)), 2, 1 << 20)
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("long"))


def base_id(base: str | Column) -> Column:
    """The short code of a dispatching base number, or NULL."""
    n = base_number_value(base)
    prefix = (F.when(n % 7 == 0, F.lit("s/"))
              .when(n % 3 == 0, F.lit("a/"))
              .otherwise(F.lit("e/")))
    digits = F.lower(F.hex(n))
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    return F.when(n.isNotNull(), F.concat(prefix, padded))


def base_id_py(base: str | None) -> str | None:
    """Plain-Python statement of the same rule, for checking the expression."""
    if base is None:
        return None
    rest = base.strip()[1:]
    if not rest or not rest.isascii() or not rest.isdigit():
        return None
    n = int(rest)
    if n >= 1 << 63:
        return None
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return prefix + format(n, "03x")
