"""Choosing rows within groups: newest, best, one whole row per key, long to wide.

Whole-row picks are written as a grouped ``max`` over a struct whose leading
fields are the ranking and whose trailing fields are the rest of the row.
That keeps every column from one and the same input row, gives a repeatable
choice among ties, and, unlike a window, is computed with partial
aggregation before the shuffle: a hot key (one sample holding a tenth of all
peaks) is reduced on every map task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablens.session import reuse


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ()) -> DataFrame:
    """One whole row per key: the greatest by ``order``, then by the other columns.

    Struct comparison puts NULL below any value, so a NULL ranking field loses
    to a present one (``DESC NULLS LAST``). Remaining ties are broken by the
    row's other columns in their order, which makes the pick repeatable.
    Output columns: ``keys`` then the other columns in input order.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ranked, *[F.col(c) for c in rest])
    top = df.groupBy(*keys).agg(F.max(packed).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in rest])


def newest_row(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The newest row per key, where a NULL timestamp counts as newest.

    Among equally new rows the greatest ``tiebreak`` wins.
    """
    return top_row(df, keys, [F.col(ts).isNull(), F.col(ts), *tiebreak])


def group_max(df: DataFrame, keys: Sequence[str], score: str, alias: str | None = None) -> DataFrame:
    """Highest non-NULL score per key (NULL when all are NULL)."""
    return df.groupBy(*keys).agg(F.max(score).alias(alias or f"max_{score}"))


def best_rows(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Every row whose score equals the highest non-NULL score of its key.

    All ties and duplicates are kept; keys whose scores are all NULL give
    nothing. The maximum is a partial aggregation and is materialised, so
    that the join deals rows by key and score and not by the key alone: a hot
    key is spread over many tasks.
    """
    scored = df.where(F.col(score).isNotNull())
    best = reuse(scored.groupBy(*keys).agg(F.max(score).alias("_best")), "best-scores")
    joined = scored.join(best, list(keys), "inner")
    return joined.where(F.col(score) == F.col("_best")).select(*df.columns)


def widen(df: DataFrame, key: str, category: str, categories: Sequence[str],
          metrics: Sequence[str], prefixes: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one row per key, one column group per category.

    ``df`` must hold at most one row per (key, category). Written as
    conditional aggregation (what ``pivot`` with fixed values expands to),
    which is a single partial-aggregated shuffle on ``key``.
    """
    prefixes = list(prefixes or [c.lower() for c in categories])
    aggs = []
    for cat, prefix in zip(categories, prefixes):
        packed = F.struct(*[F.col(m) for m in metrics])
        aggs.append(F.max(F.when(F.col(category) == F.lit(cat), packed)).alias(f"_{prefix}"))
    wide = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)]
    for prefix in prefixes:
        cols += [F.col(f"_{prefix}.{m}").alias(f"{prefix}_{m}") for m in metrics]
    return wide.select(*cols)
