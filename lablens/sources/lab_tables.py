"""Reading the raw lab exports, and the load audit with clean and quarantine copies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablens.sources.id_lists import STATUS_BAD, list_status
from lablens.sources.schemas import ID_LIST_COLUMNS, LAB_TABLES, ROW_KEY, SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one export with its declared schema.

    Only the columns a plan later selects are read (the scan prunes columns
    and takes pushed filters). A missing file or column raises at once.
    """
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(table_path(location, name)).columns)
    if missing:
        raise ValueError(f"{table_path(location, name)} lacks the columns {sorted(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


class LabTables(dict):
    """Lazily loaded lab tables of one folder, keyed by table name."""

    def __init__(self, spark: SparkSession, location: str, names: Iterable[str] = LAB_TABLES):
        super().__init__()
        self.spark = spark
        self.location = location
        self._names = set(names)

    def __missing__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        df = load(self.spark, self.location, name)
        self[name] = df
        return df


def tables_from(spark: SparkSession, location: str) -> LabTables:
    return LabTables(spark, location)


def bad_row_reason(name: str):
    """Column giving why a row breaks a declared rule, or NULL when it is valid."""
    key = F.col(ROW_KEY[name])
    reason = F.when(key.isNull(), F.lit(f"{ROW_KEY[name]} is null"))
    for col in ID_LIST_COLUMNS.get(name, ()):
        reason = reason.when(
            list_status(F.col(col)) == STATUS_BAD, F.lit(f"{col} is not a JSON array of strings")
        )
    return reason


def load_audit(
    spark: SparkSession,
    location: str,
    clean_location: str | None = None,
    quarantine_location: str | None = None,
    names: Iterable[str] = LAB_TABLES,
) -> DataFrame:
    """Per table: all rows, exact duplicate rows and rows that break a rule.

    Every table is read with its declared schema; a missing file fails the
    job. When locations are given, valid rows go unchanged to
    ``clean_location/<table>`` and bad rows, with a ``reason`` column, to
    ``quarantine_location/<table>``.

    The counts come from one aggregation per table: rows are first grouped by
    all their columns (NULLs equal, partial aggregation on the map side), so
    the distinct-row count, the total and the bad-row count fall out of a
    second, tiny aggregation over the groups.
    """
    results = []
    for name in names:
        df = load(spark, location, name)
        tagged = df.withColumn("_reason", bad_row_reason(name))
        if clean_location:
            (tagged.where(F.col("_reason").isNull()).drop("_reason")
             .write.mode("overwrite").parquet(f"{clean_location.rstrip('/')}/{name}"))
        if quarantine_location:
            (tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
             .write.mode("overwrite").parquet(f"{quarantine_location.rstrip('/')}/{name}"))
        groups = tagged.groupBy(*df.columns, "_reason").agg(F.count(F.lit(1)).alias("_n"))
        results.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                F.count(F.lit(1)).alias("_distinct"),
                F.coalesce(F.sum(F.when(F.col("_reason").isNotNull(), F.col("_n"))), F.lit(0)).alias("bad_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint").alias("rows"),
                (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_duplicates"),
                F.col("bad_rows").cast("bigint").alias("bad_rows"),
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
