"""Helpers shared by the text operators: word rules, hash folds, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word is a run of characters other than ASCII white space. Python's
#: bytes.split() cuts at the same six characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts that are held as Python objects at once.
SLICE_ROWS = 2000


def fold(key: Column, folds: int) -> Column:
    """A row's fold: crc32 of its key as text, modulo ``folds``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; NULL becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def map_texts(
    rows: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[list[bytes]], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, batch by batch in Python.

    ``rows`` supplies ``text_col`` and the columns ``keep`` (default: all but
    the text) that pass through. ``compute`` gets the texts of one Arrow batch
    as bytes and returns one array for each field of ``schema``.
    """
    keep = [c for c in rows.columns if c != text_col] if keep is None else keep
    added = T.StructType.fromDDL(schema)
    names = [*keep, *added.names]
    source = rows.select(*keep, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = compute(text_bytes(part.column(part.num_columns - 1)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)
        # Workers live on between tasks; what they keep unused would add up next to the JVM.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, T.StructType([*(source.schema[c] for c in keep), *added.fields]))
