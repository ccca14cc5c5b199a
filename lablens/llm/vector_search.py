"""Exact top-k search by inner product with a pivot-distance index.

Vectors are lifted to a sphere: one more component makes them all as long as
the longest. There a greater inner product is a smaller angle, and angles obey
the triangle inequality. The index keeps each vector under its nearest pivot
and its angle to it, sorted by both and cut into parts of even size.

Each query first searches the part that it lies in itself, which bounds the angle to
its k-th best row. A part is read for a batch of queries only if that bound
lets some vector of it be near enough; inside, rings around pivots are taken from
the most promising outwards, and a query leaves out every ring beyond its bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lablens.llm.vectors import TILE, Best, matrix, whole_vectors
from lablens.session import reuse

#: Rows drawn as pivots.
PIVOTS = 32
#: Rows in a part: a 32nd of the table, within these bounds; queries in a batch.
PART_ROWS = (4096, 1 << 17)
BATCH_QUERIES = 1 << 16
#: Rounding errors of angles stay far below this.
SLACK = 1e-3


class Sphere:
    """Pivots and angles on the sphere that all vectors are lifted to."""

    def __init__(self, pivots: np.ndarray, square: int):
        self.radius = max(1.0, float(square)) ** 0.5
        self.pivots = pivots.astype(np.float64)
        self.heights = self.height((self.pivots ** 2).sum(axis=1))
        #: Products of whole numbers are exact in float32 up to this length.
        self.kind = np.float32 if square < 2**24 else np.float64

    def height(self, squares: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius ** 2 - squares, 0))

    def row_angles(self, rows: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Angles of lifted rows to every pivot."""
        near = rows @ self.pivots.T + self.height(squares)[:, None] * self.heights
        return np.arccos(np.clip(near / self.radius ** 2, -1, 1))

    def query_angles(self, queries: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Angles of queries, drawn out to the sphere, to every pivot."""
        return np.arccos(np.clip(queries @ self.pivots.T / (np.sqrt(np.maximum(squares, 1))[:, None] * self.radius), -1, 1))

    def reach(self, scores: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """The angle within which all rows lie that score at least so high."""
        angle = np.arccos(np.clip(scores / (np.sqrt(np.maximum(squares, 1)) * self.radius), -1, 1))
        return np.where(squares > 0, angle + SLACK, np.pi + SLACK)


def _rings(pivot: np.ndarray) -> list[slice]:
    """Rows sorted by pivot and angle, cut where the pivot changes and after every TILE rows."""
    starts = np.flatnonzero(np.diff(pivot, prepend=-1))
    return [slice(at, min(at + TILE, end)) for start, end in zip(starts, [*starts[1:], len(pivot)])
            for at in range(start, end, TILE)]


def _search(part: pa.Table, queries: pa.Table, count: int, sphere: Sphere) -> pa.Table:
    """The best rows of a part for each query: number, found_id, score."""
    width = sphere.pivots.shape[1]
    part = part.sort_by([("pivot", "ascending"), ("angle", "ascending")])
    ids, pivot, angle = (part[c].to_numpy() for c in ("id", "pivot", "angle"))
    rows, vectors = matrix(part["vector"], width).astype(sphere.kind), matrix(queries["vector"], width)
    numbers, own, squares = (queries[c].to_numpy() for c in ("number", "id", "square"))
    bound = queries["bound"].to_numpy()
    best, rings = Best(len(vectors), count, ids), _rings(pivot)
    for first in range(0, len(vectors), TILE):
        some = np.arange(first, min(first + TILE, len(vectors)))
        to_pivots = sphere.query_angles(vectors[some], squares[some])
        gaps = [np.maximum(angle[r.start] - to_pivots[:, p], to_pivots[:, p] - angle[r.stop - 1])
                for r in rings for p in [pivot[r.start]]]
        for ring in np.argsort([gap.mean() for gap in gaps]):
            least = np.maximum(bound[some], best.worst()[some])
            alive = gaps[ring] <= sphere.reach(least, squares[some])
            if alive.any():
                asked, r = some[alive], rings[ring]
                scores = (vectors[asked].astype(sphere.kind) @ rows[r].T).astype(np.int64)
                best.add(asked, r, scores, (own[asked, None] != ids[r]) & (scores >= bound[asked, None]))
    query, row, scores = best.found()
    return pa.table({"number": numbers[query], "found_id": ids[row], "score": scores})


def top_scores(rows: DataFrame, queries: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
               scale: float = 64) -> DataFrame:
    """The ``count`` rows with the highest inner product for each query, exactly.

    ``queries`` marks the query rows; each is compared with all rows of other
    ids. A score is the inner product of vectors of floor(``scale`` * x). Ties
    go to the smaller id. Ids are whole numbers.

    Returns query_id, rank (from 1), vec_id and score. Rows with a NULL id, or a
    vector that is NULL or holds a NULL or non-finite component, take no part.
    Repeated rows count one by one. Shorter vectors count as filled up with
    zeros. Other columns are ignored; an empty table gives an empty result.
    """
    known = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("query"), F.col(vector_col).alias("components"))
    known = reuse(whole_vectors(known, "components", scale, ["id", "query"]), "whole-vectors")
    size = known.agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.max("square").alias("square"),
                     F.max(F.length("vector")).alias("bytes")).first()
    drawn = known.orderBy(F.xxhash64("id"), "vector").limit(PIVOTS).select("vector").toArrow()
    sphere = Sphere(matrix(drawn["vector"], (size.bytes or 0) // 4), size.square or 0)
    parts = max(1, -(-size.rows // min(max(size.rows // 32, PART_ROWS[0]), PART_ROWS[1])))
    batches = max(1, -(-size.queries // BATCH_QUERIES))
    width = sphere.pivots.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                angles = sphere.row_angles(matrix(table["vector"], width), table["square"].to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1))],
                                                 names=[*batch.schema.names, "pivot", "angle"])

    placed = known.mapInArrow(place, "id long, query boolean, vector binary, square long, pivot int, angle double")
    index = reuse(placed.repartitionByRange(parts, "pivot", "angle", "id").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number")), "pivot-index")

    def at_home(part: pa.Table) -> pa.Table:
        asked = part.filter(part["query"])
        asked = asked.append_column("bound", pa.array(np.full(len(asked), -(1 << 40)), pa.int64()))
        found = _search(part, asked, count, sphere).group_by("number").aggregate([("score", "min"), ("score", "count")])
        full = pa.compute.equal(found["score_count"], count)
        return found.filter(full).select(["number", "score_min"]).rename_columns(["number", "bound"])

    bounds = index.groupBy("part").applyInArrow(at_home, "number long, bound long")
    asked = reuse(index.where("query").join(bounds, "number", "left").select(
        "number", "id", "vector", "square", F.coalesce("bound", F.lit(-(1 << 40))).alias("bound"),
        F.floor(F.col("part") * batches / parts).cast("int").alias("batch")), "bounded-queries")

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query and pivot the angles at which rows may be good enough."""
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                squares = table["square"].to_numpy()
                angles = sphere.query_angles(matrix(table["vector"], width), squares)
                reach = sphere.reach(table["bound"].to_numpy(), squares)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(table["batch"].to_numpy(), angles.shape[1])), pa.array(np.tile(np.arange(angles.shape[1], dtype=np.int32), len(table))),
                     pa.array((angles - reach).ravel()), pa.array((angles + reach).ravel())], names=["batch", "pivot", "low", "high"])

    spans = asked.mapInArrow(span, "batch int, pivot int, low double, high double").groupBy("batch", "pivot").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    rings = index.groupBy("part", "pivot").agg(F.min("angle").alias("near"), F.max("angle").alias("far"))
    visits = reuse(rings.join(spans, "pivot").where("near <= high and far >= low").select("part", "batch").distinct(), "visits")

    def search(part: pa.Table, queries: pa.Table) -> pa.Table:
        return _search(part, queries, count, sphere)

    found = index.join(visits, "part").groupBy("part", "batch").cogroup(
        asked.join(visits, "batch").groupBy("part", "batch")).applyInArrow(search, "number long, found_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "found_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best.join(asked.select("number", F.col("id").alias("query_id")), "number").select(
        "query_id", "rank", F.col("found_id").alias("vec_id"), "score")
