"""Lab operations reports: turnaround against exact answers and on built rows."""

import datetime as dt

import pytest

from lablens import reports
from lablens.plans import operations
from lablens.plans.operations_sql import ASSAY_TURNAROUND_EXACT_SQL, ASSAY_TURNAROUND_WAITS_SQL
from lablens.testing import duckdb_views


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_turnaround_counts_and_means_exact_percentiles_close(spark, request, folder):
    location = request.getfixturevalue(folder)
    con = duckdb_views(location)
    got = {r.panel: r for r in reports.assay_turnaround(spark, location).collect()}
    exact = {p: (n, mean, early) for p, n, mean, early in con.sql(ASSAY_TURNAROUND_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    waits = {}
    for panel, days in con.sql(ASSAY_TURNAROUND_WAITS_SQL).fetchall():
        waits.setdefault(panel, []).append(days)
    for panel, (n, mean, early) in exact.items():
        row = got[panel]
        assert row.lots == n and row.before_registration == early
        assert row.mean_days == pytest.approx(mean, rel=1e-9, abs=1e-9)
        vals = sorted(waits[panel])
        for q, v in ((0.5, row.median_days), (0.9, row.p90_days)):
            lo = min(i for i, x in enumerate(vals) if x == pytest.approx(v, abs=1e-6))
            hi = max(i for i, x in enumerate(vals) if x == pytest.approx(v, abs=1e-6))
            assert lo - 0.01 * n - 1 <= q * n <= hi + 1 + 0.01 * n, (panel, q)


def _tables(spark, lots, results, peaks):
    empty_stab = spark.createDataFrame([], "sample_id string, created_at timestamp_ntz")
    empty_poly = spark.createDataFrame([], "final_product_id string, created_at timestamp_ntz")
    empty_ce = spark.createDataFrame([], "sample string, created_at timestamp_ntz")
    return {
        "final_product": spark.createDataFrame(
            lots, "id string, parent_product_id string, format string, created_at timestamp_ntz, archived boolean"),
        "product_results": spark.createDataFrame(results, "final_product_id string, created_at timestamp_ntz"),
        "stability": empty_stab,
        "polyreactivity": empty_poly,
        "ce_peak": empty_ce,
        "hplc_peak": spark.createDataFrame(
            peaks, "sample string, assay_type string, percent_area double, acquired_at timestamp_ntz"),
    }


def test_turnaround_on_built_rows(spark):
    t0 = dt.datetime(2024, 1, 1)
    lots = [("L1", None, "f", t0, False), ("L2", None, "f", t0, False),
            ("L3", None, "f", None, False),           # no registration time: left out
            ("L4", None, "f", t0, True),              # archived: left out
            ("L5", None, "f", t0, None)]              # archived unknown: not curated
    results = [("L1", t0 + dt.timedelta(days=2)), ("L1", t0 + dt.timedelta(days=9)),
               ("L2", t0 - dt.timedelta(days=1)),     # before registration
               ("L3", t0), ("L4", t0), ("L5", t0), ("L_UNKNOWN", t0), ("L2", None)]
    peaks = [("L1", "SEC", 90.0, t0 + dt.timedelta(days=4)), ("L1", "SEC", 5.0, t0 + dt.timedelta(days=3)),
             ("L2", "sec", 90.0, t0 + dt.timedelta(days=1)),   # not an exact assay name
             ("L2", "SMAC", None, t0 + dt.timedelta(hours=12))]
    got = {r.panel: r for r in operations.assay_turnaround(_tables(spark, lots, results, peaks)).collect()}
    assert set(got) == {"results", "sec", "smac"}
    assert got["results"].lots == 2 and got["results"].before_registration == 1
    assert got["results"].mean_days == pytest.approx(0.5)
    assert got["sec"].lots == 1 and got["sec"].median_days == pytest.approx(3.0)
    assert got["smac"].median_days == pytest.approx(0.5)


def test_step_gain_on_built_rows(spark):
    t0 = dt.datetime(2024, 1, 1)
    lots = [("P", None, "f", t0, False), ("C", "P", "f", t0, False), ("C2", "P_ARCH", "f", t0, False),
            ("P_ARCH", None, "f", t0, True), ("C3", "P_MISSING", "f", t0, False), ("C4", "P", "g", t0, False)]
    peaks = [("P", "SEC", 80.0, t0), ("P", "SEC", 15.0, t0), ("P", "SEC", None, t0),
             ("C", "SEC", 95.5, t0), ("C", "SCX", 99.0, t0), ("C2", "SEC", 90.0, t0), ("P_ARCH", "SEC", 70.0, t0),
             ("C4", "SEC ", 99.0, t0)]   # trailing space: not an SEC row, so C4 has no purity
    out = [tuple(r) for r in operations.purification_step_gain(_tables(spark, lots, [], peaks)).collect()]
    assert out == [("C", "P", "f", 95.5, 80.0, pytest.approx(15.5))]
