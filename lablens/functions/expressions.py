"""Scalar column expressions shared by the reports.

Each is a built-in Spark expression, evaluated inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size correction for CE by construct format: the measured size is divided by
# the factor of the lot's format; any other format (or spelling) is left as is.
CE_SIZE_FACTORS: dict[str, float] = {"format 1": 1.17, "format 2": 1.27, "format 3": 1.27}

# Entity registry numbers: the first digits right after a capital E.
REGISTRY_NUMBER_PATTERN = r"E([0-9]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fallback(own: str | Column, other: str | Column) -> Column:
    """The own value, or ``other`` when the own value is NULL."""
    return F.coalesce(_col(own), _col(other))


def finite(value: str | Column) -> Column:
    """The value, or NULL if it is NaN or infinite."""
    return F.when(F.abs(_col(value)) < float("inf"), _col(value))


def ascii_upper(text: str | Column) -> Column:
    """The text with a to z as A to Z; other letters stay, so its length does too."""
    return F.translate(_col(text), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def by_lineage(link: str | Column, own: str | Column, parent: str | Column) -> Column:
    """The own value when there is no parent link, else the parent's (even NULL)."""
    return F.when(_col(link).isNull(), _col(own)).otherwise(_col(parent))


def round_half_up(col: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value goes through ``decimal(28,10)`` first so that the rounding is
    decimal, not binary; the result is ``decimal(28, places)``.
    """
    return F.round(_col(col).cast("decimal(28,10)"), places).cast(f"decimal(28,{places})")


def calibrated_size(size: str | Column, fmt: str | Column,
                    factors: Mapping[str, float] = CE_SIZE_FACTORS) -> Column:
    """CE size divided by its format's factor, rounded to 2 decimals."""
    f = _col(fmt)
    factor = None
    for name, value in factors.items():
        factor = F.when(f == F.lit(name), F.lit(value)) if factor is None else factor.when(f == F.lit(name), F.lit(value))
    factor = F.lit(1.0) if factor is None else factor.otherwise(F.lit(1.0))
    return round_half_up(_col(size) / factor, 2)


def registry_number(col: str | Column, pattern: str = REGISTRY_NUMBER_PATTERN) -> Column:
    """First capture of ``pattern`` as int; NULL when nothing matches.

    ``regexp_extract`` gives '' for no match, which is turned into NULL
    before the cast; a number too large for int also gives NULL.
    """
    digits = F.regexp_extract(_col(col), pattern, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def concat_present(*cols: str | Column) -> Column:
    """Concatenate, reading NULL as empty text; never NULL itself."""
    return F.concat_ws("", *[_col(c) for c in cols])
