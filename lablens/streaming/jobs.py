"""Stream jobs over the lab exports.

Each job reads an export as a file stream, keeps its progress in a
checkpoint folder, and writes through a restart-safe sink
(``lablens.streaming.sinks``). ``run_*`` functions start the stream, let it
process every file present (``availableNow``) and return the resulting
table; called again with the same folders after new files arrive, they
resume where they stopped.

No watermark is set anywhere: late rows (peaks injected up to months
before rows already seen) must still count, so state is kept per key. The
keys are samples, lots or (hour, assay) pairs: the state grows with the
number of keys, not with the number of rows, and lives in RocksDB.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from lablens.plans.qc import main_peak
from lablens.session import is_folder, path_exists
from lablens.sources.schemas import SCHEMAS
from lablens.streaming.sinks import DistinctAppend, KeyedLog


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> StreamPaths:
        folder = folder.rstrip("/")
        return cls(f"{folder}/table", f"{folder}/checkpoint")


def export_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one export, read with its declared schema.

    ``source`` is either a landing folder that receives the export's files
    or a folder holding ``<table>.parquet`` next to other exports; in the
    latter case only that file, or that folder of part files, is read.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = f"{source.rstrip('/')}/{table}.parquet"
    if is_folder(spark, single):
        return reader.parquet(single)
    if path_exists(spark, single):
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    return reader.parquet(source)


def _run(stream: DataFrame, sink, paths: StreamPaths, mode: str, name: str) -> None:
    query: StreamingQuery = (
        stream.writeStream.queryName(name).outputMode(mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- deduplicated ingest ------------------------------------------------------

def peak_ingest_sink(paths: StreamPaths) -> DistinctAppend:
    acquired = F.col("acquired_at")
    month = F.year(acquired) * 100 + F.month(acquired)
    return DistinctAppend(paths.output, SCHEMAS["hplc_peak"], month, "acq_month")


def run_hplc_peak_ingest(spark: SparkSession, source: str, paths: StreamPaths,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append HPLC peak exports to a peak table holding each distinct row once.

    Re-exported peaks (exact duplicates, NULLs equal) are stored once; every
    other row is stored however late it arrives.
    """
    sink = peak_ingest_sink(paths)
    _run(export_stream(spark, source, "hplc_peak", max_files_per_trigger), sink, paths, "append",
         "hplc_peak_ingest")
    return sink.table(spark)


# --- keyed results ------------------------------------------------------------

SEC_MAIN_PEAK_SCHEMA = StructType([
    StructField("sample", SCHEMAS["hplc_peak"]["sample"].dataType),
    StructField("purity", SCHEMAS["hplc_peak"]["percent_area"].dataType),
    StructField("rt_min", SCHEMAS["hplc_peak"]["retention_time"].dataType),
    StructField("height", SCHEMAS["hplc_peak"]["height"].dataType),
    StructField("area", SCHEMAS["hplc_peak"]["area"].dataType),
    StructField("entry_id", SCHEMAS["hplc_peak"]["entry_id"].dataType),
])


def run_sec_main_peak(spark: SparkSession, source: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sample's SEC main peak, kept current as peaks arrive.

    The streaming query is the batch definition (``main_peak``) applied to
    the stream: a grouped maximum of a struct per sample, whose state is one
    struct per sample. Duplicates cannot change a maximum; late peaks can.
    """
    peaks = export_stream(spark, source, "hplc_peak", max_files_per_trigger)
    sink = KeyedLog(paths.output, SEC_MAIN_PEAK_SCHEMA, ["sample"])
    _run(main_peak(peaks, "SEC"), sink, paths, "update", "sec_main_peak")
    return sink.table(spark)


def run_latest_results(spark: SparkSession, source: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The newest product result row per lot, kept current as results arrive.

    A late row with an earlier ``created_at`` loses the grouped maximum and
    never replaces a newer row; the whole winning row is kept together.
    """
    results = export_stream(spark, source, "product_results", max_files_per_trigger)
    sink = KeyedLog(paths.output, SCHEMAS["product_results"], ["final_product_id"])
    _run(_newest_result(results), sink, paths, "update", "latest_results")
    return sink.table(spark)


def _newest_result(results: DataFrame) -> DataFrame:
    """Grouped maximum of (created_at, rest of the row) per lot."""
    cols = [f.name for f in SCHEMAS["product_results"].fields if f.name not in ("final_product_id", "created_at")]
    packed = F.struct(F.col("created_at"), *[F.col(c) for c in cols])
    top = results.groupBy("final_product_id").agg(F.max(packed).alias("_top"))
    return top.select("final_product_id", *[F.col(f"_top.{c}").alias(c) for c in cols],
                      F.col("_top.created_at").alias("created_at"))


HOURLY_SCHEMA = StructType([
    StructField("hour", TimestampNTZType()),
    StructField("assay_type", SCHEMAS["hplc_peak"]["assay_type"].dataType),
    StructField("rows", LongType()),
])


def run_hourly_injection_counts(spark: SparkSession, source: str, paths: StreamPaths,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Peak rows per (hour of acquisition, assay type as stored), late rows included."""
    peaks = export_stream(spark, source, "hplc_peak", max_files_per_trigger)
    hour = F.expr(
        "acquired_at - make_dt_interval(0, 0, minute(acquired_at), extract(second from acquired_at))")
    counts = peaks.groupBy(hour.alias("hour"), F.col("assay_type")).agg(F.count(F.lit(1)).alias("rows"))
    sink = KeyedLog(paths.output, HOURLY_SCHEMA, ["hour", "assay_type"])
    _run(counts, sink, paths, "update", "hourly_injection_counts")
    return sink.table(spark)


# --- overdue lots -----------------------------------------------------------------

#: The tables that hold results, with the columns naming the lot and the time.
RESULT_TIMES = {
    "product_results": ("final_product_id", "created_at"),
    "stability": ("sample_id", "created_at"),
    "polyreactivity": ("final_product_id", "created_at"),
    "ac_sins": ("final_product_id", "created_at"),
    "ce_peak": ("sample", "created_at"),
    "hplc_peak": ("sample", "acquired_at"),
}
FIRST_RESULT_SCHEMA = StructType([
    StructField("final_product_id", SCHEMAS["final_product"]["id"].dataType),
    StructField("source_batch_id", SCHEMAS["final_product"]["source_batch_id"].dataType),
    StructField("registered_at", TimestampNTZType()),
    StructField("first_result_at", TimestampNTZType()),
])


def run_overdue_lots(spark: SparkSession, source: str, paths: StreamPaths, days: int, as_of: dt.datetime,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lots that nobody measured within ``days`` of their registration, as far as due by ``as_of``.

    Registrations and results of all assays form one stream. Its state is one
    row per lot: the registration and the earliest result. A result that
    arrives late lowers that time and so takes its lot off the list; nothing expires.
    """
    lots = export_stream(spark, source, "final_product", max_files_per_trigger)
    curated = lots.where("archived = false and created_at is not null").select(
        F.col("id").alias("final_product_id"), F.struct(F.col("created_at").alias("at"), "source_batch_id").alias("registered"),
        F.lit(None).cast(TimestampNTZType()).alias("result_at"))
    for table, (sample, at) in RESULT_TIMES.items():
        results = export_stream(spark, source, table, max_files_per_trigger)
        curated = curated.unionAll(results.select(
            sample, F.lit(None).cast(curated.schema["registered"].dataType), F.col(at).cast(TimestampNTZType())))
    known = curated.groupBy("final_product_id").agg(F.max("registered").alias("registered"), F.min("result_at").alias("first_result_at"))
    sink = KeyedLog(paths.output, FIRST_RESULT_SCHEMA, ["final_product_id"])
    _run(known.select("final_product_id", "registered.source_batch_id", F.col("registered.at").alias("registered_at"), "first_result_at"),
         sink, paths, "update", "overdue_lots")
    due = F.col("registered_at") + F.lit(dt.timedelta(days=days))
    unmeasured = F.col("first_result_at").isNull() | (F.col("first_result_at") > F.col("due_at"))
    return sink.table(spark).withColumn("due_at", due).where((F.col("due_at") <= F.lit(as_of).cast(TimestampNTZType())) & unmeasured).select(
        "final_product_id", "source_batch_id", "registered_at", "due_at", "first_result_at")
