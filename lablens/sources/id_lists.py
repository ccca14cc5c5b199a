"""JSON link lists stored as text, turned into ``array<string>`` columns.

The exports keep many-to-many links as JSON text such as ``["ED1", "ED2"]``.
A value counts as a list of ids only when it parses as a JSON array whose
elements are all strings. Everything else (a bare string, an object, a
truncated array, an array holding ``null`` or a number) is *bad*: it holds no
ids, and the loader can quarantine it. SQL NULL stays distinct from ``[]``:
an empty allow-list admits everyone, a NULL one admits nobody.

Parsing is done once per column with Spark's variant functions, so it stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablens.sources.schemas import ID_LIST_COLUMNS

STATUS_OK, STATUS_NULL, STATUS_BAD = "ok", "null", "bad"


# The JSON parser stops at the end of the first value, so the text as a whole
# must look like one array of strings too.
_STRING = r'"(?:[^"\\]|\\.)*+"\s*+'
WHOLE_ARRAY = rf"\A\s*+\[\s*+(?:{_STRING}(?:,\s*+{_STRING})*+)?+\]\s*+\z"


def _as_variant_array(text: Column) -> Column:
    whole = F.when(text.rlike(WHOLE_ARRAY), text)
    return F.try_variant_get(F.try_parse_json(whole), "$", "array<variant>")


def list_status(text: Column) -> Column:
    """'ok', 'null' or 'bad' for a JSON list text column."""
    arr = _as_variant_array(text)
    all_strings = F.forall(arr, lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    return (
        F.when(text.isNull(), F.lit(STATUS_NULL))
        .when(arr.isNotNull() & all_strings, F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_BAD))
    )


def parse_ids(text: Column) -> Column:
    """The ids in order, repeats kept, or NULL when the text is NULL or bad."""
    arr = _as_variant_array(text)
    all_strings = F.forall(arr, lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    ids = F.transform(arr, lambda x: F.variant_get(x, "$", "string"))
    return F.when(arr.isNotNull() & all_strings, ids)


def id_list_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, list column) with the parsed ids and status.

    This is a narrow projection of each source, so it streams through the
    scan with no shuffle; ``quarantined`` below selects the bad values.
    """
    parts = []
    for table_name, cols in ID_LIST_COLUMNS.items():
        df = tables[table_name]
        for col in cols:
            parts.append(
                df.select(
                    F.lit(table_name).alias("table_name"),
                    F.col("id").alias("row_id"),
                    F.lit(col).alias("column_name"),
                    parse_ids(F.col(col)).alias("ids"),
                    list_status(F.col(col)).alias("status"),
                    F.col(col).alias("raw_text"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_id_lists(tables: dict[str, DataFrame]) -> DataFrame:
    """Parsed list columns of processes and expression DNA, with a status."""
    return id_list_report(tables).drop("raw_text")


def quarantined(report: DataFrame) -> DataFrame:
    """The malformed list values of ``id_list_report``, with their raw text."""
    return report.where(F.col("status") == STATUS_BAD).withColumn(
        "reason", F.lit("malformed id list")
    )


def explode_ids(df: DataFrame, key: str, ids: str, out: str) -> DataFrame:
    """Edge table (key, out) from an id array; an id repeated in a list once.

    Rows whose list is NULL, bad or empty contribute no edge.
    """
    return df.select(F.col(key), F.explode(F.array_distinct(F.col(ids))).alias(out)).where(
        F.col(out).isNotNull()
    )
