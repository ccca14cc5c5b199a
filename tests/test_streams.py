"""Stream jobs: files land in pieces, late and duplicated; the job stops and
resumes; the final table equals the batch definition over the whole export."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from lablens import reports
from lablens.streaming.jobs import RESULT_TIMES, StreamPaths, peak_ingest_sink
from lablens.streaming.jobs_sql import OVERDUE_LOTS_SQL
from lablens.testing import compare, duckdb_views, rows_of_spark


def _land(src: str, landing: str, pieces: int, seed: int = 11) -> list[str]:
    """Write the export's rows, shuffled (so many arrive late), as numbered files."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(np.arange(table.num_rows), pieces)):
        path = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(table.take(chunk), path)
        paths.append(path)
    return paths


def _staged(src: str, scratch: str, pieces: int = 6) -> tuple[str, str]:
    """A landing folder holding the first half of the pieces, and a folder with the rest."""
    landing, later = f"{scratch}/landing", f"{scratch}/later"
    files = _land(src, later, pieces)
    os.makedirs(landing, exist_ok=True)
    for f in files[: pieces // 2]:
        os.replace(f, f"{landing}/{os.path.basename(f)}")
    return landing, later


def _release(later: str, landing: str) -> None:
    for name in sorted(os.listdir(later)):
        os.replace(f"{later}/{name}", f"{landing}/{name}")


def _multiset(df):
    cols, rows = rows_of_spark(df)
    return cols, sorted(rows, key=repr)


@pytest.mark.parametrize("job,table,batch", [
    (reports.sec_main_peak_stream, "hplc_peak", reports.sec_main_peak),
    (reports.latest_results_stream, "product_results", None),
    (reports.hourly_injection_counts_stream, "hplc_peak", None),
    (reports.hplc_peak_stream_ingest, "hplc_peak", reports.distinct_result_rows),
])
def test_stream_resumes_and_matches_batch(spark, sf001, scratch, job, table, batch):
    landing, later = _staged(f"{sf001}/{table}.parquet", scratch)
    folder = f"{scratch}/job"
    first = job(spark, landing, folder, max_files_per_trigger=1)
    first_count = first.count()
    _release(later, landing)
    final = job(spark, landing, folder, max_files_per_trigger=2)
    assert final.count() >= first_count
    whole = spark.read.parquet(f"{sf001}/{table}.parquet")
    if job is reports.sec_main_peak_stream:
        want = batch(spark, sf001)
    elif job is reports.latest_results_stream:
        from pyspark.sql import functions as F
        newest = whole.groupBy("final_product_id").agg(F.max("created_at").alias("created_at"))
        got_keys = final.select("final_product_id", "created_at")
        assert _multiset(got_keys) == _multiset(newest.select("final_product_id", "created_at"))
        # each stored row is one whole input row (NULLs equal), never a mix of rows
        assert final.subtract(whole.select(*final.columns)).count() == 0
        return
    elif job is reports.hourly_injection_counts_stream:
        from pyspark.sql import functions as F
        from pyspark.sql.types import TimestampNTZType
        hour = F.date_trunc("hour", "acquired_at").cast(TimestampNTZType())
        want = whole.groupBy(hour.alias("hour"), "assay_type").agg(F.count(F.lit(1)).alias("rows"))
    else:
        want = whole.distinct()
    assert _multiset(final) == _multiset(want.select(*final.columns))


def test_ingest_batch_replay_writes_nothing_twice(spark, sf001, scratch):
    paths = StreamPaths.under(f"{scratch}/ingest")
    sink = peak_ingest_sink(paths)
    peaks = spark.read.parquet(f"{sf001}/hplc_peak.parquet")
    part_a, part_b = peaks.randomSplit([0.5, 0.5], seed=3)
    sink(part_a, 0)
    sink(part_b.unionByName(part_a.limit(50)), 1)
    sink(part_b.unionByName(part_a.limit(50)), 1)  # the same batch replayed after a failure
    assert _multiset(sink.table(spark)) == _multiset(peaks.distinct())


def test_ingest_reads_only_the_months_a_batch_touches(spark, sf001, scratch):
    paths = StreamPaths.under(f"{scratch}/ingest-prune")
    sink = peak_ingest_sink(paths)
    peaks = spark.read.parquet(f"{sf001}/hplc_peak.parquet")
    sink(peaks, 0)
    one_month = peaks.where("acquired_at >= '2023-05-01' AND acquired_at < '2023-06-01'")
    stored = sink.stored_for(one_month, 1)
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = stored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    filters = plan[plan.index("PartitionFilters"):]
    assert "202305" in filters[:filters.index("]")]
    stored_months = {r[0] for r in stored.select("acq_month").distinct().collect()}
    assert stored_months == {202305}
    sink(one_month, 1)
    assert _multiset(sink.table(spark)) == _multiset(peaks.distinct())


def test_overdue_lots_resume_and_take_late_results(spark, sf0001, scratch):
    """Registrations land first and results in pieces: a lot leaves the list when a result in time arrives."""
    later, landing = f"{scratch}/later", f"{scratch}/landing"
    for table in ("final_product", *RESULT_TIMES):
        _land(f"{sf0001}/{table}.parquet", f"{later}/{table}.parquet", 3)
        os.makedirs(f"{landing}/{table}.parquet")
        for name in sorted(os.listdir(f"{later}/{table}.parquet"))[:3 if table == "final_product" else 1]:
            os.replace(f"{later}/{table}.parquet/{name}", f"{landing}/{table}.parquet/{name}")
    first = reports.overdue_lots_stream(spark, landing, f"{scratch}/job", max_files_per_trigger=1).collect()
    for table in RESULT_TIMES:
        _release(f"{later}/{table}.parquet", f"{landing}/{table}.parquet")
    final = reports.overdue_lots_stream(spark, landing, f"{scratch}/job", max_files_per_trigger=1)
    assert compare(final, duckdb_views(sf0001), OVERDUE_LOTS_SQL) == []
    assert {r.final_product_id for r in first} > {r.final_product_id for r in final.collect()}
