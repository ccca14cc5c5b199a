"""Sketches against exact answers; anomaly, clustering and model jobs on built rows."""

import datetime as dt
import itertools
import random

import pytest

from lablens import reports
from lablens.plans import models, trends
from lablens.testing import duckdb_views

ASSAYS = "('SEC', 'SCX', 'HIC', 'SMAC')"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_purity_percentiles_rank_within_one_percent(spark, request, folder):
    location = request.getfixturevalue(folder)
    con = duckdb_views(location)
    got = {r.assay_type: r for r in reports.approx_purity_percentiles(spark, location).collect()}
    values = {}
    for assay, v in con.sql(f"SELECT assay_type, percent_area FROM hplc_peak WHERE assay_type IN {ASSAYS} "
                            "AND percent_area IS NOT NULL").fetchall():
        values.setdefault(assay, []).append(v)
    assert set(got) == set(values)
    for assay, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[assay].rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[assay][col]
            lo = next(i for i, x in enumerate(vals) if x == v)
            hi = max(i for i, x in enumerate(vals) if x == v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n, (assay, col)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_samples_close_to_exact(spark, request, folder):
    location = request.getfixturevalue(folder)
    con = duckdb_views(location)
    exact = {(m, a): n for m, a, n in con.sql(
        "SELECT CAST(date_trunc('month', acquired_at) AS DATE), assay_type, count(DISTINCT sample) "
        "FROM hplc_peak GROUP BY ALL").fetchall()}
    got = {(r.month, r.assay_type): r.samples for r in reports.approx_distinct_samples(spark, location).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 1000:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def _peak_rows(rng, sample, assay, entry, start, main, rt, extra_peaks):
    rows = [(sample, assay, 1, main, rt, 1.0, 1.0, entry, start)]
    rest = 100.0 - main
    for k in range(extra_peaks):
        rows.append((sample, assay, k + 2, round(rest / extra_peaks, 1), rt + 1 + k, 1.0, 1.0, entry,
                     start + dt.timedelta(milliseconds=k + 1)))
    return rows


def test_peak_profile_flags_the_odd_injection(spark):
    rng = random.Random(5)
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for i in range(60):
        start = t0 + dt.timedelta(hours=i)
        rows += _peak_rows(rng, f"S{i % 7}", "SEC", f"E{i // 6}", start,
                           round(rng.uniform(94, 98), 1), round(rng.uniform(7.9, 8.1), 3), 2)
    # The same injection exported twice must not look like a bigger one.
    rows += rows[:3]
    odd_start = t0 + dt.timedelta(days=30)
    rows += _peak_rows(rng, "S_ODD", "SEC", "E_ODD", odd_start, 41.0, 12.5, 8)
    df = spark.createDataFrame(rows, "sample string, assay_type string, peak_number int, percent_area double, "
                                     "retention_time double, height double, area double, entry_id string, "
                                     "acquired_at timestamp_ntz")
    out = {(r.sample, r.injected_at): r for r in trends.peak_profile_anomalies(df).collect()}
    assert len(out) == 61
    assert out[("S_ODD", odd_start)].anomalous
    assert sum(r.anomalous for r in out.values()) <= 3
    assert all(r.peaks == 3 for k, r in out.items() if k[0] != "S_ODD")


def _runs_by_scan(rows, gap_seconds=60):
    """Injection start of every row, found by one ordered pass per key."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1], r[7]), []).append(r)
    out = []
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: r[8])
        start = prev = None
        for r in key_rows:
            if prev is None or (r[8] - prev).total_seconds() > gap_seconds:
                start = r[8]
            prev = r[8]
            out.append((r[0], r[1], r[2], r[7], r[8], start))
    return sorted(out, key=repr)


PEAK_SCHEMA = ("sample string, assay_type string, peak_number int, percent_area double, retention_time double, "
               "height double, area double, entry_id string, acquired_at timestamp_ntz")


def test_injection_runs_match_an_ordered_scan_across_bucket_edges(spark):
    t0 = dt.datetime(2024, 3, 1, 9, 58, 0)
    rows = []
    # One run every 50 s for three hours: a single injection crossing several buckets.
    rows += [("REF", "SEC", k, 1.0, 1.0, 1.0, 1.0, "E1", t0 + dt.timedelta(seconds=50 * k)) for k in range(220)]
    # Runs just either side of an hour edge: 30 s apart joins them, 61 s apart splits them.
    edge = dt.datetime(2024, 3, 2, 11, 0, 0)
    rows += [("S1", "SEC", 1, 1.0, 1.0, 1.0, 1.0, "E2", edge - dt.timedelta(seconds=15)),
             ("S1", "SEC", 2, 1.0, 1.0, 1.0, 1.0, "E2", edge + dt.timedelta(seconds=15)),
             ("S1", "SCX", 1, 1.0, 1.0, 1.0, 1.0, "E2", edge - dt.timedelta(seconds=31)),
             ("S1", "SCX", 2, 1.0, 1.0, 1.0, 1.0, "E2", edge + dt.timedelta(seconds=30))]
    # A NULL experiment is a key of its own; tied times stay in one run.
    rows += [("S2", "HIC", k, 1.0, 1.0, 1.0, 1.0, None, edge + dt.timedelta(minutes=3 * (k // 2)))
             for k in range(12)]
    rows += [("S2", "HIC", 1, 1.0, 1.0, 1.0, 1.0, "E3", edge)] * 2
    # An empty hour between two runs of one key, and a run after a long pause.
    rows += [("S3", "SMAC", 1, 1.0, 1.0, 1.0, 1.0, "E4", edge + dt.timedelta(hours=h, seconds=s))
             for h, s in ((0, 0), (0, 59), (2, 0), (2, 55), (9, 5))]
    # Not one of the four assays: left out.
    rows += [("S4", "CE", 1, 1.0, 1.0, 1.0, 1.0, "E5", edge)]
    df = spark.createDataFrame(rows, PEAK_SCHEMA)
    got = sorted(((r.sample, r.assay_type, r.peak_number, r.entry_id, r.acquired_at, r.injected_at)
                  for r in trends.injections(df).collect()), key=repr)
    assert got == _runs_by_scan([r for r in rows if r[1] != "CE"])
    starts = {r[5] for r in got if r[0] == "REF"}
    assert starts == {t0}


def test_injection_runs_match_an_ordered_scan_on_the_tables(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/hplc_peak.parquet")
    cols = ["sample", "assay_type", "peak_number", "percent_area", "retention_time", "height", "area",
            "entry_id", "acquired_at"]
    rows = [tuple(r) for r in df.select(*cols).where(
        "assay_type IN ('SEC', 'SCX', 'HIC', 'SMAC')").collect()]
    got = sorted(((r.sample, r.assay_type, r.peak_number, r.entry_id, r.acquired_at, r.injected_at)
                  for r in trends.injections(df).collect()), key=repr)
    assert got == _runs_by_scan(rows)


def test_outcome_model_learns_a_planted_rule(spark):
    """Made-up lots whose purity follows their melting temperature."""
    rng = random.Random(1)
    batches, lots, stab, peaks = [], [], [], []
    for i in range(600):
        bid, lot = f"B{i:04d}", f"L{i:04d}"
        tm = rng.uniform(55, 85)
        batches.append((bid, rng.choice(["CHO-S", "HEK293-6E", None]), rng.choice([True, False, None]),
                        rng.choice([96.0, 500.0, None]), rng.choice(["format 1", "Format 2 "]), 8.0,
                        rng.uniform(50000, 250000), 1.4, rng.choice(["P1", "p2", None])))
        lots.append((lot, bid, False))
        stab.append((lot, tm, 10.0, 0.1, None, 60.0))
        purity = 97.0 if tm > 70 else 80.0
        peaks.append((lot, "SEC", 1, purity + rng.uniform(-2, 2), 8.0, 1.0, 1.0, "E1", dt.datetime(2024, 1, 1)))
    tables = {
        "source_batch": spark.createDataFrame(batches, (
            "id string, expression_system string, afucosylated boolean, volume_ml double, format string, "
            "final_protein_complex_pi_computed double, final_protein_complex_mw_computed double, "
            "final_protein_complex_ext_coeff_computed double, project string")),
        "final_product": spark.createDataFrame(lots, "id string, source_batch_id string, archived boolean"),
        "stability": spark.createDataFrame(stab, "sample_id string, tm1_c double, z_ave_dia_nm double, "
                                                 "pdi double, tagg_266_c double, tagg_473_c double"),
        "hplc_peak": spark.createDataFrame(peaks, (
            "sample string, assay_type string, peak_number int, percent_area double, retention_time double, "
            "height double, area double, entry_id string, acquired_at timestamp_ntz")),
    }
    preds = models.lot_qc_outcome_predictions(tables)
    assert preds.count() == 600
    quality = models.evaluate(preds).first()
    assert quality.rows > 60
    assert quality.accuracy >= 0.9
    assert quality.auc >= 0.95
