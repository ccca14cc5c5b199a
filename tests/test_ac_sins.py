"""The optional AC-SINS panel of the QC dashboard on built rows."""

import datetime as dt
import random

from lablens.plans import qc
from lablens.sources.lab_tables import tables_from
from lablens.sources.schemas import SCHEMAS


def test_ac_sins_panels_follow_lot_and_parent(spark, sf001):
    tables = tables_from(spark, sf001)
    base = qc.qc_dashboard(tables, sort=False)
    lots = [r.final_product_id for r in base.select("final_product_id").collect()]
    parents = [r.parent_product_id for r in base.select("parent_product_id").collect() if r.parent_product_id]
    rng = random.Random(4)
    rows = []
    # Made-up AC-SINS results for the test: replicates per lot, one orphan row, some NULL values.
    for lot in sorted(set(lots[::2] + parents[::2])):
        for k in range(rng.randint(1, 3)):
            rows.append((lot, rng.choice([None, rng.uniform(530, 545)]), rng.uniform(0, 15), rng.uniform(0, 100),
                         f"EX{k}", dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 5))))
    rows.append(("NO_SUCH_LOT", 540.0, 1.0, 1.0, "EX9", dt.datetime(2024, 1, 1)))
    tables["ac_sins"] = spark.createDataFrame(rows, SCHEMAS["ac_sins"])

    newest = {}
    for r in rows:
        key = (r[5], r[1:5])
        if r[0] not in newest or _ranks_higher(key, newest[r[0]][0]):
            newest[r[0]] = (key, r)
    got = qc.qc_dashboard(tables, sort=False, ac_sins=True)
    cols = got.columns
    assert cols[cols.index("polydna_cv") + 1: cols.index("polydna_cv") + 7] == qc.AC_SINS_COLUMNS
    assert got.drop(*qc.AC_SINS_COLUMNS).subtract(base).count() == 0
    assert got.count() == base.count()
    for r in got.collect():
        own = newest.get(r.final_product_id)
        par = newest.get(r.parent_product_id) if r.parent_product_id else None
        assert (r.acsins_avg_nm, r.acsins_shift_pbs, r.acsins_pct_pos) == (own[1][1:4] if own else (None,) * 3)
        assert (r.pacsins_avg_nm, r.pacsins_shift_pbs, r.pacsins_pct_pos) == (par[1][1:4] if par else (None,) * 3)


def _ranks_higher(a, b):
    """Newest timestamp first, then the other values in column order, NULL lowest."""
    def norm(key):
        ts, rest = key
        return (ts, tuple((v is not None, v if v is not None else 0) for v in rest))
    return norm(a) > norm(b)
