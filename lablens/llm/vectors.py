"""Helpers for exact search over embedding vectors: whole-number vectors, matrices of rows, best scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marks an empty place among the best scores.
NONE = np.iinfo(np.int64).min
#: Rows and queries that are multiplied at once.
TILE = 2048


def whole_vectors(rows: DataFrame, vector_col: str, scale: float, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``vector``: floor(scale * x) of each component as 32-bit integers in a row's bytes.

    Adds ``square``, the vector's squared length. NULL vectors and vectors with
    a NULL or non-finite component are left out. An empty vector stays.
    A component beyond 32 bits raises an error.
    """
    source = rows.select(*keep, F.col(vector_col).cast("array<double>").alias("_vector"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(len(keep)).is_valid())
            lists = batch.column(len(keep))
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False))
            odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            whole = np.where(np.isfinite(values), values, 0)
            if np.abs(whole).max(initial=0) >= 2**31:
                raise OverflowError("a vector's component is too large for 32-bit integers")
            squares = np.concatenate([[0], np.cumsum(whole.astype(np.int64) ** 2)])
            packed = pa.Array.from_buffers(pa.large_binary(), len(lists), [
                None, pa.py_buffer(4 * ends), pa.py_buffer(whole.astype("<i4"))]).cast(pa.binary())
            made = pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], packed, pa.array(np.diff(squares[ends]))], names=[*keep, "vector", "square"])
            yield made.filter(pa.array(np.diff(odd[ends]) == 0))

    added = T.StructType.fromDDL("vector binary, square long")
    return source.mapInArrow(convert, T.StructType([*(source.schema[c] for c in keep), *added.fields]))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False) // 4
    values = np.frombuffer(b"".join(column.to_pylist()), "<i4")
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), np.int32)
    out[np.arange(width) < lengths[:, None]] = values
    return out


class Best:
    """The best ``count`` scores of each query among rows that arrive tile by tile.

    A score and its row's place in the order of ids share one integer, so ties go to the smaller id.
    """

    def __init__(self, queries: int, count: int, ids: np.ndarray):
        self.order = np.argsort(ids, kind="stable")
        self.place = np.empty(len(ids), np.int64)
        self.place[self.order] = np.arange(len(ids) - 1, -1, -1)
        self.bits = len(ids).bit_length()
        self.keys = np.full((queries, count), NONE)

    def add(self, queries: np.ndarray, rows: slice, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Take in the scores of some queries (by number) with a range of rows, where ``allowed``."""
        keys = np.where(allowed, (scores << self.bits) | self.place[rows], NONE)
        better = keys.max(axis=1, initial=NONE) > self.keys[queries].min(axis=1)
        queries, keys = queries[better], keys[better]
        both = np.concatenate([self.keys[queries], keys], axis=1)
        self.keys[queries] = np.partition(both, keys.shape[1], axis=1)[:, keys.shape[1]:]

    def worst(self) -> np.ndarray:
        """Each query's lowest kept score; NONE shifted down while places are empty."""
        return self.keys.min(axis=1) >> self.bits

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, row numbers and scores of all that was kept."""
        query, slot = np.nonzero(self.keys != NONE)
        keys = self.keys[query, slot]
        place = keys & ((1 << self.bits) - 1)
        return query, self.order[len(self.order) - 1 - place], keys >> self.bits
