"""Inputs that once gave wrong results: odd JSON, other time zones, folders of part files, flat series."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from lablens import reports
from lablens.plans.cohort import narrowing_predicate
from lablens.plans.trends import control_limits
from lablens.sources.id_lists import list_status, parse_ids
from lablens.sources.lab_tables import load


def test_text_around_an_array_is_malformed(spark):
    texts = ['["a"]', ' [ "a" , "b\\"]" ] ', "[]", '["a"] x', '["a"]]', '["a"]["b"]', '["a",]', "[1]", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", list_status(F.col("t")).alias("s"), parse_ids(F.col("t")).alias("ids")).orderBy("i").collect()
    assert [r.s for r in got] == ["ok"] * 3 + ["bad"] * 5 + ["null"]
    assert [r.ids for r in got[:4]] == [["a"], ["a", 'b"]'], [], None]


def test_recency_does_not_move_with_the_process_time_zone(spark, monkeypatch):
    rows = spark.sql("select timestamp_ntz'2025-03-01 00:00:00' created_at union all select timestamp_ntz'2025-02-28 23:59:59'")
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        kept = rows.where(narrowing_predicate(days=1, as_of=dt.datetime(2025, 3, 2))).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r.created_at for r in kept] == [dt.datetime(2025, 3, 1)]


def test_constant_series_is_in_control(spark):
    peaks = spark.range(1, 13).select(
        F.lit("S").alias("sample"), F.lit("SEC").alias("assay_type"), F.lit(93.1).alias("percent_area"),
        F.expr("make_timestamp_ntz(2024, cast(id as int), 1, 0, 0, 0)").alias("acquired_at"))
    assert not any(r.out_of_control for r in control_limits(peaks, "S").collect())


def test_stream_reads_an_export_of_part_files(spark, sf0001, scratch):
    peaks = load(spark, sf0001, "hplc_peak")
    peaks.repartition(3).write.parquet(f"{scratch}/hplc_peak.parquet")
    assert reports.sec_main_peak_stream(spark, scratch).count() == reports.sec_main_peak(spark, sf0001).count() > 0


def test_missing_column_is_an_error(spark, sf0001, scratch):
    load(spark, sf0001, "ce_peak").drop("purity").write.parquet(f"{scratch}/ce_peak.parquet")
    with pytest.raises(ValueError, match="purity"):
        load(spark, scratch, "ce_peak")
