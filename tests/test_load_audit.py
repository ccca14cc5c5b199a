"""The load audit's counts against a brute-force reading of every export."""

import json

import pytest

from lablens import reports
from lablens.sources.schemas import ID_LIST_COLUMNS, LAB_TABLES, ROW_KEY
from lablens.testing import duckdb_views


def _is_id_list(text):
    try:
        value = json.loads(text)
    except ValueError:
        return False
    return isinstance(value, list) and all(isinstance(x, str) for x in value)


def _expected(location):
    con = duckdb_views(location)
    want = {}
    for name in LAB_TABLES:
        rows = con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        distinct = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
        cols = [ROW_KEY[name], *ID_LIST_COLUMNS.get(name, ())]
        bad = 0
        for r in con.sql(f"SELECT {', '.join(cols)} FROM {name}").fetchall():
            if r[0] is None or any(v is not None and not _is_id_list(v) for v in r[1:]):
                bad += 1
        want[name] = (rows, rows - distinct, bad)
    return want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_load_audit_counts_and_copies(spark, request, folder, scratch):
    location = request.getfixturevalue(folder)
    out = f"{scratch}/load"
    got = {r.table_name: (r.rows, r.exact_duplicates, r.bad_rows)
           for r in reports.load_lab_tables(spark, location, out).collect()}
    want = _expected(location)
    assert got == want
    for name in ("source_process", "expression_dna", "hplc_peak"):
        clean = spark.read.parquet(f"{out}/clean/{name}").count()
        quarantine = spark.read.parquet(f"{out}/quarantine/{name}")
        assert clean == want[name][0] - want[name][2]
        assert quarantine.count() == want[name][2]
        if want[name][2]:
            assert quarantine.where("reason IS NULL").count() == 0


def test_missing_export_fails(spark, scratch):
    with pytest.raises(Exception):
        reports.load_lab_tables(spark, f"{scratch}/nothing-here", f"{scratch}/out").collect()
