"""One sample with half of all rows is split over several tasks."""

import re

import pytest
from pyspark.sql import functions as F

from lablens.operators.graph import connected_components
from lablens.operators.joins import restrict
from lablens.operators.pick import best_rows
from lablens.session import reuse

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def small_limits(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_LIMITS}
    for key, value in SMALL_LIMITS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _peaks(spark):
    return spark.range(0, 80_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.col("id").cast("string")).alias("sample"),
        (F.col("id") % 100).cast("double").alias("score"), F.col("id").alias("peak"))


def _final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_best_rows_split_a_hot_sample(spark, small_limits):
    best = best_rows(_peaks(spark), ["sample"], "score")
    assert len(best.collect()) == 800 + 40_000
    # Dealt by sample and score, not by sample alone.
    dealt = re.findall(r"Exchange hashpartitioning\(.*", _final_plan(best))
    assert any("sample#" in keys and "score#" in keys for keys in dealt)


def test_restriction_splits_a_hot_sample(spark, small_limits):
    peaks = _peaks(spark)
    kept = restrict(peaks, "sample", reuse(peaks.select("sample").distinct(), "samples"))
    assert len(kept.collect()) == 80_000
    assert "skew=true" in _final_plan(kept)


def test_components_of_one_giant_key(spark, small_limits):
    """Half of all nodes share one key, and a chain of keys links some of the rest."""
    nodes = spark.range(0, 6000, 1, 4).select(F.col("id").alias("node"))
    hot = nodes.where("node % 2 = 0").select("node", F.lit(-1).cast("long").alias("key"))
    chain = nodes.where("node % 2 = 1 and node < 40")
    links = hot.unionByName(chain.select("node", F.col("node").alias("key"))).unionByName(
        chain.select("node", (F.col("node") + 2).alias("key")))
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert got == {n: 0 if n % 2 == 0 else 1 if n < 40 else n for n in range(6000)}
