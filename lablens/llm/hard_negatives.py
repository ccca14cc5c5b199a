"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact inner products of whole numbers, found with fast float32
matrix products in a residue number system: the product is taken modulo
several small primes, so small that no partial sum leaves the whole numbers
that float32 holds, and Chinese remaindering puts the residues together.

Anchors meet all rows in blocks: rows are dealt into parts, anchors into
batches, and each pair of a part and a batch is one group of bounded size that
returns its best rows per anchor. A window over those picks the final ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lablens.llm.vectors import TILE, Best, matrix, whole_vectors
from lablens.session import reuse

#: Residues lie within 510 of zero, so 64 products of two add up to less than 2**24.
PRIMES = (1021, 1019, 1013, 1009)
SLICE = 64
#: Rows in a part: a 32nd of the table, within these bounds; more anchors than the last make several batches.
PART_ROWS = (4096, 1 << 18)
BATCH_ANCHORS = 1 << 17


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Integers modulo a prime, as close to zero as possible."""
    half = prime // 2
    return (values + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T of integer matrices, exact, as 64-bit integers."""
    longest = [float(np.sqrt((side.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for side in (left, right)]
    bound = longest[0] * longest[1] * 1.001 + 1
    total, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        a, b = (_centred(side, prime).astype(np.float32) for side in (left, right))
        residue = np.zeros(total.shape, np.float32)
        for at in range(0, left.shape[1], SLICE):
            residue += a[:, at:at + SLICE] @ b[:, at:at + SLICE].T
            residue -= prime * np.rint(residue / prime)
        digit = _centred((residue.astype(np.int64) - total) % prime * pow(modulus, -1, prime), prime)
        total += modulus * digit
        modulus *= prime
        if modulus > 2 * bound:
            return total
    raise OverflowError("vectors are too long for exact scores")


FOUND = "number long, slot int, found_id long, score long"


def _blocks(part: pa.Table, batch: pa.Table) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor numbers, a range of rows, their scores, and whether labels and ids are equal."""
    width = max(pc.max(pc.binary_length(t["vector"])).as_py() // 4 for t in (part, batch))
    rows, anchors = matrix(part["vector"], width), matrix(batch["vector"], width)
    labels, own_labels = part["label"].to_numpy(), batch["label"].to_numpy()
    ids, own_ids = part["id"].to_numpy(), batch["id"].to_numpy()
    for start in range(0, len(rows), TILE):
        some = slice(start, start + TILE)
        for first in range(0, len(anchors), TILE):
            chosen = np.arange(first, min(first + TILE, len(anchors)))
            yield (chosen, some, exact_products(anchors[chosen], rows[some]),
                   own_labels[chosen, None] == labels[some], own_ids[chosen, None] == ids[some])


def _found(part: pa.Table, batch: pa.Table, slots: list[Best]) -> pa.Table:
    """The kept rows of every anchor; a slot is one of its positives."""
    ids, numbers = part["id"].to_numpy(), batch["number"].to_numpy()
    tables = []
    for slot, best in enumerate(slots):
        anchor, row, scores = best.found()
        tables.append(pa.table({"number": numbers[anchor], "slot": pa.array(np.full(len(row), slot, np.int32)),
                                "found_id": ids[row], "score": scores}))
    return pa.concat_tables(tables)


def _grid(rows: DataFrame, anchors: DataFrame, parts: int, batches: int,
          search: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Apply ``search`` to each pair of a part of the rows and a batch of anchors."""
    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.select("*", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int").alias("part"),
                       every(batches).alias("batch"))
    right = anchors.select("*", F.pmod("number", F.lit(batches)).cast("int").alias("batch"), every(parts).alias("part"))

    def both(part: pa.Table, batch: pa.Table) -> pa.Table:
        return search(part, batch) if part.num_rows and batch.num_rows else _found(part.slice(0, 0), batch.slice(0, 0), [
            Best(0, 1, np.zeros(0, np.int64))])

    return left.groupBy("part", "batch").cogroup(right.groupBy("part", "batch")).applyInArrow(both, FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each anchor's slot, with their rank."""
    order = Window.partitionBy("number", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    scale: float = 256, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of another label within a window.

    ``anchors`` marks the anchor rows. A score is the inner product of vectors
    of floor(``scale`` * x). An anchor's positives are its ``positives`` best
    rows of its own label; a negative's score lies within ``window`` percent of
    the positive's, both ends included. Higher scores come first, ties by
    smaller id. Ids and labels are whole numbers.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a NULL id or label, or a vector that is NULL
    or holds a NULL or non-finite component, take no part. Repeated rows count
    one by one, but no anchor gets rows with its own id. Shorter vectors count
    as filled up with zeros. Other columns are ignored; an empty table gives
    an empty result.
    """
    known = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector_col).alias("components"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    known = reuse(whole_vectors(known, "components", scale, ["id", "label", "anchor"]).drop("square"), "whole-vectors")
    queries = reuse(known.where("anchor").select("id", "label", "vector", F.monotonically_increasing_id().alias("number")), "anchors")
    every, known = known.count(), known.select("id", "label", "vector")
    parts = max(1, -(-every // min(max(every // 32, PART_ROWS[0]), PART_ROWS[1])))
    batches = max(1, -(-queries.count() // BATCH_ANCHORS))

    def same_label(part: pa.Table, batch: pa.Table) -> pa.Table:
        best = Best(batch.num_rows, positives, part["id"].to_numpy())
        for chosen, some, scores, same, own in _blocks(part, batch):
            best.add(chosen, some, scores, same & ~own)
        return _found(part, batch, [best])

    def in_window(part: pa.Table, batch: pa.Table) -> pa.Table:
        highest = np.full((batch.num_rows, positives), np.iinfo(np.int64).min // 200)
        for at, scores in enumerate(batch["scores"].to_pylist()):
            highest[at, :len(scores)] = scores
        slots = [Best(batch.num_rows, negatives, part["id"].to_numpy()) for _ in range(positives)]
        for chosen, some, scores, same, own in _blocks(part, batch):
            other = ~(same | own)
            for slot, best in enumerate(slots):
                top = highest[chosen, slot, None]
                best.add(chosen, some, scores, other & (window[0] * top <= 100 * scores) & (100 * scores <= window[1] * top))
        return _found(part, batch, slots)

    chosen = reuse(_ranked(_grid(known, queries, parts, batches, same_label), positives), "positives")
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda s: s["score"])
    with_scores = queries.join(chosen.groupBy("number").agg(scores.alias("scores")), "number")
    hard = _ranked(_grid(known, with_scores, parts, batches, in_window), negatives)
    pairs = chosen.select("number", (F.col("rank") - 1).alias("slot"), F.col("found_id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return hard.join(pairs, ["number", "slot"]).join(queries.select("number", F.col("id").alias("anchor_id")), "number").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
