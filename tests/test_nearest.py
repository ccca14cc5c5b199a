"""Joins on nearness against plain searches, on made-up rows with ties, NULLs and one hot key."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Row

from lablens.operators.edits import near_texts
from lablens.operators.nearest import last_before, reduce_within
from lablens.plans.injections import new_peaks, purity_vs_reference
from lablens.plans.molecules import binder_target_conflicts, cdr_placement
from lablens.sources.schemas import SCHEMAS

START = dt.datetime(2024, 1, 1)


def test_last_before(spark):
    draw = random.Random(2)
    # Few distinct times, so that left and right rows often share one; most rows have key "a".
    def rows(size):
        return [(draw.choice("aaaaaab"), START + dt.timedelta(minutes=draw.randint(0, 400) * 17), i) for i in range(size)]
    left, right = rows(300) + [("c", START, 1), ("a", None, 2)], rows(60) + [("a", None, 99)]
    want = Counter()
    for key, at, n in left:
        earlier = [(t, m) for k, t, m in right if k == key and t is not None and at is not None and t < at]
        want[(key, at, n, max(earlier, default=(None, None))[1])] += 1
    schema = "key string, at timestamp_ntz, n int"
    got = last_before(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["key"], "at")
    assert Counter((r.key, r.at, r.n, r.before and r.before.n) for r in got.collect()) == want


def test_reduce_within(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aaab"), draw.randint(-300, 300) / 100, i) for i in range(400)]
    got = reduce_within(spark.createDataFrame(rows, "key string, x double, n int"), ["key"], "x", 0.1000005, least="min(n)", many="count(*)")
    for r in got.collect():
        near = [n for k, x, n in rows if k == r.key and round(abs(x - r.x), 6) <= 0.1]
        assert (r.least, r.many) == (min(near), len(near))
    assert got.count() == len(rows)


def _peak(sample, at, area, time=1.0, assay="SEC"):
    return Row(sample=sample, assay_type=assay, peak_number=1, percent_area=area, retention_time=time,
               height=None, area=None, entry_id=None, acquired_at=at)


def _peaks(spark, rows):
    schema = SCHEMAS["hplc_peak"]
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def test_purity_vs_reference(spark):
    second = dt.timedelta(seconds=1)
    hour = START + dt.timedelta(hours=1)
    rows = [_peak("R", hour - second, 90.0), _peak("R", hour, 95.0),  # one injection across the hour
            _peak("R", hour + 2 * second, float("nan")), _peak("R", hour + 3 * second, 80.0),  # another
            _peak("L", hour - second, 50.0), _peak("L", hour + 60 * second, 60.0), _peak("L", hour + 61 * second, 70.0),
            _peak("L", hour + 61 * second, 70.0), _peak("L", hour + 900 * second, 10.0, assay="HIC")]
    got = {(r.assay_type, r.injected_at): (r.purity, r.reference_at, r.purity_difference)
           for r in purity_vs_reference(_peaks(spark, rows), "R").collect()}
    assert got == {("SEC", hour - second): (50.0, None, None), ("HIC", hour + 900 * second): (10.0, None, None),
                   ("SEC", hour + 60 * second): (70.0, hour + 3 * second, -10.0)}


def test_new_peaks(spark):
    day = dt.timedelta(days=1)
    rows = [_peak("L", START, 90.0, 5.0), _peak("L", START + day, 1.0, 5.2), _peak("L", START + day, 2.0, 5.21),
            _peak("L", START + day, 3.0, 5.21), _peak("L", START + 2 * day, 4.0, 5.4), _peak("L", START + 2 * day, None, 9.0)]
    got = {(r.measured_on, r.retention_time): (r.percent_area, r.seen_again) for r in new_peaks(_peaks(spark, rows)).collect()}
    assert got == {((START + day).date(), 5.21): (3.0, True), ((START + 2 * day).date(), 9.0): (None, False)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_near_texts(spark, max_edits):
    draw = random.Random(max_edits)
    texts = sorted({"".join(draw.choices("ab", k=draw.randint(0, 9))) for _ in range(150)} | {"A" * 80, "A" * 79 + "B", "A" * 81})
    want = {(frozenset((a, b)), d) for i, a in enumerate(texts) for b in texts[:i] if (d := distance(a, b)) <= max_edits}
    got = [(frozenset((r.text_a, r.text_b)), r.edits) for r in near_texts(
        spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "t string"), "t", max_edits).collect()]
    assert set(got) == want and len(got) == len(want)


def test_binder_target_conflicts(spark):
    # Invented chains and targets.
    chains = [("c1", "ARDYW"), ("c2", "arDYWG"), ("c3", "ARDYW"), ("c4", "QQQQQQQ"), ("c5", "")]
    entities = [("e1", "c1", "TGA x TGB"), ("e2", "c2", "TGC"), ("e3", "c3", "tgb x TGD"), ("e4", "c1", " x "), ("e5", "c4", "TGZ"),
                ("e6", "c1", "TGC x TGE"), ("e7", "c5", "TGQ")]
    entity = spark.createDataFrame([(*e, False) for e in entities],
                                   "id string, vh string, bispecific_target_descriptive_naming string, archived boolean")
    chain = spark.createDataFrame([(*c, False) for c in chains], "id string, cdr3 string, archived boolean")
    got = {(r.binder_a, r.binder_b, r.edits, r.cdr3_a, r.targets_b) for r in binder_target_conflicts(entity, chain).collect()}
    assert got == {("e1", "e2", 1, "ARDYW", "TGC"), ("e2", "e3", 1, "arDYWG", "tgb x TGD"), ("e1", "e6", 0, "ARDYW", "TGC x TGE"),
                   ("e3", "e6", 0, "ARDYW", "TGC x TGE")}


def test_cdr_placement(spark):
    rows = [("ok", "xxABxCDxEFx", "ab", "CD", "EF"), ("twice", "ABABCDEF", "AB", "CD", "EF"), ("order", "CDABEF", "AB", "CD", "EF"),
            ("overlap", "AAA", "AA", "A", "A"), ("tight", "AAAA", "AA", "A", "A"), ("none", None, "A", "A", "A"), ("empty", "AB", "", "A", "B")]
    got = {r.chain_id: (r.status, r.cdr2_start, r.frameworks) for r in cdr_placement(
        spark.createDataFrame(rows, "id string, amino_acids string, cdr1 string, cdr2 string, cdr3 string")).collect()}
    assert got == {"ok": ("ok", 6, ["xx", "x", "x", "x"]), "twice": ("ambiguous", None, None), "order": ("wrong", None, None),
                   "overlap": ("wrong", None, None), "tight": ("ok", 3, ["", "", "", ""]), "none": ("incomplete", None, None),
                   "empty": ("incomplete", None, None)}
