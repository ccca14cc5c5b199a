"""Row predicates as Spark column expressions.

All follow SQL three-valued logic on purpose: a NULL input makes the
predicate NULL and ``where`` drops the row, exactly as a hand-written SQL
filter would. Every function returns a ``Column``, so Catalyst can push the
filter into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default tolerance (in Da) around a molecular-weight target.
MW_TOLERANCE = 25000.0
# Plate-scale run volumes (mL) that never belong to a cohort.
PLATE_VOLUMES = (96.0, 192.0)
# Construct MW (Da) separating heavy (above) from light (below) constructs.
HEAVY_LIGHT_CUT = 30000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def within(col: str | Column, target: float, tolerance: float = MW_TOLERANCE) -> Column:
    """``target - tolerance <= col <= target + tolerance``; NULL never passes."""
    return _col(col).between(F.lit(float(target) - tolerance), F.lit(float(target) + tolerance))


def excluding(col: str | Column, values: Iterable) -> Column:
    """Not one of ``values``. NULL is dropped, like a chain of ``!=``."""
    return ~_col(col).isin(list(values))


def is_false(col: str | Column) -> Column:
    """True only for a stored false; NULL and true both fail.

    This is how "active" (not archived) and "curated" are read throughout.
    """
    return _col(col) == F.lit(False)


def tokens(text: str | None) -> list[str] | None:
    """Split a list parameter on single spaces.

    ``None`` means "no filter"; an empty string means "nothing". Other
    separators (commas, tabs) do not split, and two spaces leave an empty
    token that matches nothing real.
    """
    if text is None:
        return None
    if text == "":
        return []
    return text.split(" ")


def in_token_list(col: str | Column, text: str | None) -> Column | None:
    """Predicate for a space-separated list parameter, or None for no filter."""
    toks = tokens(text)
    if toks is None:
        return None
    if not toks:
        return F.lit(False)
    return _col(col).isin(toks)
