"""Mix text sources to target weights by Sainte-Lague apportionment.

The mix is dealt out in equal blocks of words. Each block goes to the source
with the highest quotient target / (2 * blocks so far + 1), which gives whole
numbers that follow the targets as closely as possible.

A source's documents stand in a seeded random order, cut into shards. Each shard's
quota is a number of full passes and, for the shards at the front, one pass
more. Only the shard in which a source's quota ends has to be sorted: it
gives the place in the order up to which documents are taken once more. So
texts are never shuffled, and a source may hold any share of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lablens.llm.texts import WORD
from lablens.session import reuse

#: Words in a block.
BLOCK_WORDS = 32
#: A shard is a range of the random order: one in 2**SHARD_BITS of a source's rows.
SHARD_BITS = 10
#: How often the mix may repeat a source.
MOST_REPEATS = 3


def source_targets(sizes: dict[Hashable, int], weights: dict[Hashable, float]) -> dict[Hashable, float]:
    """Words wanted from each source: weighted shares of all words.

    A share stops at ``MOST_REPEATS`` times its source's size; what is left
    over is shared again by weight among the others.
    """
    left, targets = float(sum(sizes.values())), dict.fromkeys(sizes, 0.0)
    open_sources = {s for s in sizes if sizes[s] > 0}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        share = {s: left * weights[s] / total for s in open_sources}
        full = {s for s in open_sources if share[s] > MOST_REPEATS * sizes[s]}
        if not full:
            return targets | share
        for s in full:
            targets[s] = float(MOST_REPEATS * sizes[s])
            left -= targets[s]
        open_sources -= full
    return targets


def apportion(seats: int, claims: Sequence[float]) -> list[int]:
    """Deal ``seats`` to claims by the highest quotients claim / (2 * seats so far + 1).

    Rounding each claim's exact share gives the quotas up to a few seats,
    which then move by the same quotients; ties go to the first claim.
    """
    total = sum(claims)
    if total <= 0:
        return [0] * len(claims)
    dealt = [int(seats * c / total + 0.5) for c in claims]
    while sum(dealt) < seats:
        i = max(range(len(claims)), key=lambda k: (claims[k] / (2 * dealt[k] + 1), -k))
        dealt[i] += 1
    while sum(dealt) > seats:
        i = min((k for k in range(len(claims)) if dealt[k]), key=lambda k: (claims[k] / (2 * dealt[k] - 1), -k))
        dealt[i] -= 1
    return dealt


def cycled_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating over the sources in code-point order, a missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(1 + i % 3) for i, s in enumerate(ordered)}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_limits(rows: DataFrame, weights: Callable[[Sequence], dict] = cycled_weights) -> DataFrame:
    """One row per source: its size, target, full passes, and where in the order the last pass ends.

    ``rows`` has ``source``, ``size`` (words) and ``order`` (a random number,
    the same on every run). Documents below ``cut`` are taken once more than
    ``passes``; those at ``cut`` share the last ``spare`` words. Only sizes per source reach the driver.
    """
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights(list(sizes)))
    blocks = dict(zip(sizes, apportion(round(sum(sizes.values()) / BLOCK_WORDS), [targets[s] for s in sizes])))
    quotas = [(s, n, targets[s], *divmod(min(blocks[s] * BLOCK_WORDS, MOST_REPEATS * n), max(1, n))) for s, n in sizes.items()]
    about = rows.sparkSession.createDataFrame(quotas, "of_source string, source_size long, target double, passes long, rest long")

    def ends(parts: DataFrame, at: str, left: str) -> DataFrame:
        """Of a source's parts in order, the one in which its ``left`` words run out."""
        front = Window.partitionBy("source").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("before", F.coalesce(F.sum("size").over(front), F.lit(0)))
        return parts.where((F.col("before") <= F.col(left)) & (F.col(left) < F.col("before") + F.col("size")))

    # Rows of one source need no NULL in their key.
    known = rows.select(F.to_json(F.struct("source")).alias("source"), "size", "order", F.shiftright("order", 64 - SHARD_BITS).alias("shard"))
    rests = about.select(F.to_json(F.struct(F.col("of_source").alias("source"))).alias("source"), "rest")
    shards = known.groupBy("source", "shard").agg(F.sum("size").alias("size")).join(F.broadcast(rests), "source")
    last = ends(shards, "shard", "rest").select("source", "shard", (F.col("rest") - F.col("before")).alias("left"))
    places = known.join(last, ["source", "shard"]).groupBy("source", "order").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.first("left").alias("left"))
    cuts = ends(places, "order", "left").select(
        "source", F.col("order").alias("cut"), F.floor((F.col("left") - F.col("before")) / F.col("rows")).alias("spare"))
    return about.withColumn("source", F.to_json(F.struct(F.col("of_source").alias("source")))).join(
        cuts, "source", "left").drop("source", "rest")


def random_order(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def plan_mix(rows: DataFrame, seed: int = 42) -> DataFrame:
    """How many words the mix takes of each row.

    ``rows`` has ``source``, ``size`` (words) and ``key`` (a number that tells
    rows apart, the same on every run); other columns pass through. Adds
    ``source_size``, ``target`` and ``taken``.
    """
    order = random_order(F.col("key"), seed)
    limits = mix_limits(rows.select("source", "size", order.alias("order")))
    # One row per source, as collected for the quotas.
    placed = rows.join(F.broadcast(limits), F.col("source").eqNullSafe(F.col("of_source")))
    more = F.when(order < F.col("cut"), F.col("size")).when(order == F.col("cut"), F.least("size", "spare")).otherwise(0)
    return placed.withColumn("taken", F.col("passes") * F.col("size") + more).drop("of_source", "passes", "cut", "spare")


def mix_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id", seed: int = 42) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    Documents are whole: one that is taken more than once appears as so many
    rows, and the one at which a source's quota ends is taken if half of it
    fits. Documents without words are in no mix. A NULL source is a source of its own.
    """
    source, size = F.col(source_col).cast("string"), word_count(F.col(text_col))
    order = random_order(F.xxhash64(id_col, text_col), seed)
    limits = mix_limits(reuse(docs.select(source.alias("source"), size.alias("size"), order.alias("order")), "document-sizes"))
    limits = limits.select(F.struct("*").alias("limits"))
    rows = docs.select(F.struct("*").alias("row"), source.alias("source"), size.alias("size"), order.alias("order")).where(F.col("size") > 0)
    rows = rows.join(F.broadcast(limits), F.col("source").eqNullSafe(F.col("limits.of_source")))
    fits = (F.col("order") < F.col("limits.cut")) | ((F.col("order") == F.col("limits.cut")) & (2 * F.col("limits.spare") >= F.col("size")))
    copies = F.col("limits.passes") + F.coalesce(fits, F.lit(False)).cast("long")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("row.*")
