"""Helpers to compare a Spark result with a DuckDB reference query.

Used by the test suite: the reference SQL of a report runs in DuckDB over
views named after the raw tables, and both results are compared as
order-free multisets of rows (or in order, for sorted reports), with a
relative tolerance on floating-point values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

from lablens.sources.schemas import LAB_TABLES, OPTIONAL_SCHEMAS


def duckdb_views(location: str, names: Iterable[str] = (*LAB_TABLES, *OPTIONAL_SCHEMAS)):
    """A DuckDB connection with one view per raw table of ``location``."""
    import duckdb

    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(spark_df, con, sql: str, sort_column: str | None = None, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the reference; empty when equal.

    Rows are compared as multisets. With ``sort_column``, the Spark rows
    must also be in ascending order of that column, NULLs last (rows that
    tie on it may come in any order).
    """
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duckdb(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs reference {len(d_rows)}")
    if sort_column is not None:
        i = s_cols.index(sort_column)
        keys = [r[i] for r in s_rows]
        order = [(k is None, k if k is not None else "") for k in keys]
        if order != sorted(order):
            problems.append(f"rows are not sorted by {sort_column} ascending, NULLs last")
    s_rows = sorted(s_rows, key=_key)
    d_rows = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if not _close(a, b, rel):
            problems.append(f"row {i} differs:\n  spark     {a}\n  reference {b}")
            if len(problems) > 5:
                break
    return problems
