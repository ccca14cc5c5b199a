"""Properties of the join and pick operators on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lablens.operators.joins import members, members_left
from lablens.operators.pick import best_rows, top_row

ids = st.sampled_from(["D1", "D2", "D3", "D4", "X9"])
id_lists = st.one_of(st.none(), st.lists(ids, max_size=4))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _lists(spark, lists):
    rows = [(f"P{i}", lst) for i, lst in enumerate(lists)]
    return spark.createDataFrame(rows, "pid string, ids array<string>")


@SETTINGS
@given(lists=st.lists(id_lists, min_size=1, max_size=6))
def test_membership_joins_equal_array_contains(spark, lists):
    left = _lists(spark, lists)
    right = spark.createDataFrame([("D1",), ("D2",), ("D3",), ("D3",)], "did string")
    got = sorted(tuple(r) for r in members(left, "pid", "ids", right, "did").collect())
    want = sorted({(r.pid, r.did) for r in left.join(
        right, F.array_contains(left["ids"], right["did"]), "inner").collect()})
    assert got == want
    got_left = sorted(tuple(r) for r in members_left(left, "pid", "ids", right, "did").collect())
    matched = {p for p, _ in want}
    want_left = sorted(want + [(f"P{i}", None) for i in range(len(lists)) if f"P{i}" not in matched])
    assert sorted(got_left, key=repr) == sorted(want_left, key=repr)


values = st.one_of(st.none(), st.sampled_from([1.0, 2.0, 2.0, 3.5]))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), values, values), min_size=1, max_size=20),
       parts=st.integers(min_value=1, max_value=5))
def test_picks_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "sample string, score double, other double")
    shuffled = df.repartition(parts)
    top_a = sorted(tuple(r) for r in top_row(df, ["sample"], [F.col("score")]).collect())
    top_b = sorted(tuple(r) for r in top_row(shuffled, ["sample"], [F.col("score")]).collect())
    assert top_a == top_b
    # The picked row is a whole input row with the largest score of its sample.
    for sample, score, other in top_a:
        assert (sample, score, other) in rows
        scores = [s for k, s, _ in rows if k == sample and s is not None]
        assert score == (max(scores) if scores else None)
    best = sorted(best_rows(shuffled, ["sample"], "score").collect(), key=repr)
    want = []
    for k in {k for k, _, _ in rows}:
        scores = [s for kk, s, _ in rows if kk == k and s is not None]
        if scores:
            want += [r for r in rows if r[0] == k and r[1] == max(scores)]
    assert sorted((tuple(r) for r in best), key=repr) == sorted(want, key=repr)
