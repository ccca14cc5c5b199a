"""Join shapes the reports are built from.

Links stored as id lists are joined by exploding the list into an edge table
and equi-joining it: a hash or sort-merge join, never the nested-loop join
that ``array_contains`` in a join condition would plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.sources.id_lists import explode_ids


def members(left: DataFrame, key: str, ids: str, right: DataFrame, right_key: str,
            out: str | None = None) -> DataFrame:
    """Pairs (key, right id) where the left row's id list holds the right id.

    An id repeated in a list still gives one pair; ids naming no right row
    give none. Output columns: ``key`` and ``out`` (default ``right_key``).
    """
    out = out or right_key
    edges = explode_ids(left, key, ids, "_member")
    targets = right.select(F.col(right_key).alias("_member")).distinct()
    return edges.join(targets, "_member", "inner").select(F.col(key), F.col("_member").alias(out))


def members_left(left: DataFrame, key: str, ids: str, right: DataFrame, right_key: str,
                 out: str | None = None) -> DataFrame:
    """As ``members``, plus one (key, NULL) row for every left row with no match.

    The matches are built first and joined back on the left key, so a row
    with matches never also gets a NULL row, however many of its ids dangle
    (exploding with ``explode_outer`` before the join would add one NULL row
    per dangling id).
    """
    out = out or right_key
    matches = members(left, key, ids, right, right_key, out)
    return left.select(key).join(matches, key, "left")


def restrict(df: DataFrame, key: str, keep: DataFrame, keep_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``keep`` (``IN (subquery)``)."""
    keep_key = keep_key or key
    k = keep.select(F.col(keep_key).alias("_keep"))
    return df.join(k, df[key] == k["_keep"], "left_semi")


def full_pairing(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join: matches, plus unmatched rows of either side."""
    return left.join(right, left[left_key] == right[right_key], "full_outer")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
