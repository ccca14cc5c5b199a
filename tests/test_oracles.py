"""Every report equals its reference SQL, on sf0.01 and on the odd-rows copy."""

import pytest

from lablens.testing import compare, duckdb_views
from oracle_cases import CASES

IDS = [c[0] for c in CASES]


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duckdb_views(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_views(odd_dir)


@pytest.mark.parametrize("name,fn,sql,sort_column", CASES, ids=IDS)
def test_matches_reference_sf001(spark, sf001, duck_sf, name, fn, sql, sort_column):
    problems = compare(fn(spark, sf001), duck_sf, sql, sort_column=sort_column, rel=1e-9)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name,fn,sql,sort_column", CASES, ids=IDS)
def test_matches_reference_odd(spark, odd_dir, duck_odd, name, fn, sql, sort_column):
    problems = compare(fn(spark, odd_dir), duck_odd, sql, sort_column=sort_column, rel=1e-9)
    assert not problems, "\n".join(problems)


LARGE_COHORT_CASES = [c for c in CASES if c[0] in (
    "qc_dashboard", "qc_dashboard_with_parent_panels", "parent_assay_panel", "lot_yields", "lot_profile",
    "sec_purity_by_format")]


@pytest.mark.parametrize("name,fn,sql,sort_column", LARGE_COHORT_CASES, ids=[c[0] for c in LARGE_COHORT_CASES])
def test_large_cohort_matches_reference(spark, sf001, duck_sf, name, fn, sql, sort_column):
    """A cohort too large to broadcast is joined by lot id; the report is the same."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        problems = compare(fn(spark, sf001), duck_sf, sql, sort_column=sort_column, rel=1e-9)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not problems, "\n".join(problems)
