"""Stored reports merged run after run equal the report on the current inputs."""

from pyspark.sql import functions as F

from lablens import reports
from lablens.plans import qc
from lablens.sources.lab_tables import tables_from
from lablens.testing import rows_of_spark


def _multiset(df):
    cols, rows = rows_of_spark(df)
    return cols, sorted(rows, key=repr)


def test_qc_dashboard_store_follows_changing_inputs(spark, sf0001, sf001, odd_dir, scratch):
    store = f"{scratch}/qc"
    for location in (sf0001, odd_dir, sf001, sf001):
        stored = reports.qc_dashboard_upsert(spark, location, store)
        want = qc.qc_dashboard(tables_from(spark, location), sort=False)
        assert _multiset(stored) == _multiset(want)
        assert stored.groupBy("source_batch_id").count().where("count > 1").count() == 0
    # The last two runs saw the same inputs, so the last one had nothing to write.
    assert {r.batch_id for r in spark.read.parquet(store).select("batch_id").distinct().collect()} == {0, 1, 2}


def test_interrupted_merge_is_made_good(spark, sf0001, sf001, scratch):
    store = f"{scratch}/qc"
    reports.qc_dashboard_upsert(spark, sf0001, store)
    fresh = qc.qc_dashboard(tables_from(spark, sf001), sort=False)
    # A run that stopped after it had stored a few of its rows.
    fresh.limit(3).withColumns({"removed": F.lit(False), "batch_id": F.lit(1)}).write.partitionBy("batch_id").mode("append").parquet(store)
    assert _multiset(reports.qc_dashboard_upsert(spark, sf001, store)) == _multiset(fresh)
