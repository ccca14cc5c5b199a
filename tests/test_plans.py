"""Physical plans of the batch reports: no nested-loop or cartesian joins, no
Python in the data path, pruned scans with pushed filters."""

import inspect

import pytest

from lablens import reports

# Reports that run a stream, write a stored table or run iterative rounds
# build their results from files they write; their plans are checked by
# their own tests.
SKIP = {
    "hplc_peak_stream_ingest", "sec_main_peak_stream", "latest_results_stream", "hourly_injection_counts_stream",
    "qc_dashboard_upsert", "cdr_report_upsert", "load_lab_tables", "lot_lineage_root", "binder_families",
    "cdr_sequence_clustering",
}
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

NAMES = sorted(
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_") and name not in SKIP
)


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_pair_loops_or_python(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_main_peak_scan_prunes_columns_and_pushes_the_assay_filter(spark, sf0001):
    plan = _plan(reports.sec_main_peak(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [In(assay_type, [SEC])" in scan or "EqualTo(assay_type,SEC)" in scan
    assert "peak_number" not in scan.split("ReadSchema:")[1]
    assert "acquired_at" not in scan.split("ReadSchema:")[1]


def test_cohort_filter_reaches_the_batch_scan(spark, sf0001):
    plan = _plan(reports.batch_cohort(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(final_protein_complex_mw_computed" in scan
    assert "LessThanOrEqual(final_protein_complex_mw_computed" in scan
