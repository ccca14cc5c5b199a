"""Token-id files: documents as one array of ids with compact boundaries.

A table is written as segments. A segment holds the ids of consecutive
documents back to back (little-endian, 16 or 32 bits each) and the documents'
end positions in Elias-Fano code: the low bits of each position as they are,
the high bits as gaps in unary. That takes about two bits more per document
than the low bits alone, and the i-th position is found by selecting the i-th
set bit of the high part.

Segments are rows of a Parquet dataset, so any store that Spark writes to can
hold them, and a task that is repeated after a lost executor leaves nothing
behind.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lablens.llm.texts import text_bytes

MAGIC = b"IDS1"
#: A segment is closed when it holds so many ids or documents.
SEGMENT_IDS = 1 << 21
SEGMENT_DOCS = 1 << 14
#: Bytes of a boundary code's high part for which one count is kept.
BLOCK_BYTES = 512
#: Words whose ids a worker remembers (about 50 MB).
MEMORY_WORDS = 250_000


def encode_boundaries(ends: np.ndarray) -> bytes:
    """Elias-Fano code of a non-decreasing array of positions."""
    count, top = len(ends), int(ends[-1]) if len(ends) else 0
    low_bits = max(0, (top // max(1, count)).bit_length() - 1)
    values = ends.astype(np.uint64)
    low = ((values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    high = np.zeros((top >> low_bits) + count, np.uint8)
    high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)] = 1
    low_part = np.packbits(low.reshape(-1), bitorder="little").tobytes()
    return struct.pack("<QBQ", count, low_bits, len(low_part)) + low_part + np.packbits(high, bitorder="little").tobytes()


class Boundaries:
    """Reads positions out of an Elias-Fano code."""

    def __init__(self, code: bytes) -> None:
        self.count, self.low_bits, size = struct.unpack_from("<QBQ", code)
        start = struct.calcsize("<QBQ")
        self.low = np.frombuffer(code, np.uint8, size, start)
        self.high = np.frombuffer(code, np.uint8, -1, start + size)
        # Set bits before each block of bytes, 4 bytes a block: select() finds the block by bisection, then the bit in it.
        blocks = (self.high[at:at + BLOCK_BYTES] for at in range(0, len(self.high), BLOCK_BYTES))
        self.before = np.cumsum([0, *(int(np.bitwise_count(b).sum()) for b in blocks)], dtype=np.uint32)

    def select(self, i: np.ndarray) -> np.ndarray:
        """The i-th positions (from 0)."""
        block = np.searchsorted(self.before, i, side="right") - 1
        high = np.zeros(len(i), np.int64)
        for b in np.unique(block):
            start = int(b) * BLOCK_BYTES
            found = np.flatnonzero(np.unpackbits(self.high[start:start + BLOCK_BYTES], bitorder="little"))
            here = block == b
            high[here] = 8 * start + found[i[here] - int(self.before[b])]
        value = (high - i) << self.low_bits
        for k in range(self.low_bits):
            at = i * self.low_bits + k
            value |= ((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << k
        return value


def pack_segment(documents: list[bytes]) -> bytes:
    """One segment from each document's ids as little-endian unsigned 32-bit integers."""
    ends = np.cumsum([len(d) // 4 for d in documents], dtype=np.int64)
    ids = np.frombuffer(b"".join(documents), "<u4")
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    boundaries = encode_boundaries(ends)
    return MAGIC + struct.pack("<BQ", width, len(boundaries)) + boundaries + ids.astype(f"<u{width}").tobytes()


def unpack_segment(segment: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The documents' end positions and all ids of a segment."""
    if segment[:4] != MAGIC:
        raise ValueError("not a token-id segment")
    width, size = struct.unpack_from("<BQ", segment, 4)
    start = 4 + struct.calcsize("<BQ")
    boundaries = Boundaries(segment[start:start + size])
    return boundaries.select(np.arange(boundaries.count)), np.frombuffer(segment, f"<u{width}", -1, start + size)


class WordMemory(dict[str, bytes]):
    """Ids of the words used last, at most ``MEMORY_WORDS``; ``encode`` gives those of any other word."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= MEMORY_WORDS // 2:
            # Words that are still in use come back from here, so rare ones do not displace them.
            self.older = {**self}
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of repeated words.

    A byte-level tokenizer splits a text by a fixed pattern and merges bytes
    within each part only, so a part seen before needs no work. Texts with
    unusual characters or special tokens, and all texts of other tokenizers,
    go through the tokenizer whole.
    """

    #: The usual characters, those of them that are letters and numbers, and how the tokenizer splits texts of them.
    USUAL = re.compile(r"[\t\n\r\x20-\x7e\xa1-\u024f]*")
    LETTERS, NUMBERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"0-9\xb2\xb3\xb9\xbc-\xbe"
    PARTS = re.compile(
        rf" ?[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+")

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.by_bytes = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None
        self.special = re.compile("|".join(
            re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        # The tokenizer's names of bytes: visible Latin-1 characters stand for themselves, the rest follow from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.names = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self.words = WordMemory(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        """The ids of one part of a text."""
        named = word.encode().decode("latin-1").translate(self.names)
        return array("I", [t.id for t in self.model.tokenize(named)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not self.by_bytes or not self.USUAL.fullmatch(text) or self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, self.PARTS.findall(text)))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this worker process; later tasks find its memory of words filled."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts and write them in ascending id order to a new dataset at ``path``.

    ``end_id`` closes every document, so NULL and empty texts hold that id
    alone. NULL ids come first; repeated ids are kept, in no fixed order. The
    tokenizer file must be readable on every executor.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, before, held, names, size = None, 0, [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before]), pa.array([size]), pa.array([names], pa.list_(pa.int64())),
                 pa.array([pack_segment(held)], pa.binary())], names=["part", "before", "n_ids", "doc_ids", "segment"])

        for batch in batches:
            for part, name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                        text_bytes(batch.column(2))):
                held.append(encoder.encode(text.decode("utf-8", "replace")) + end)
                names.append(name)
                size += len(held[-1]) // 4
                if size >= SEGMENT_IDS or len(held) >= SEGMENT_DOCS:
                    yield close()
                    before, held, names, size = before + size, [], [], 0
        if held:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(
        segments, "part int, before long, n_ids long, doc_ids array<long>, segment binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, names, segment in zip(*(batch.column(i) for i in range(3))):
                ends, ids = unpack_segment(segment.as_py())
                starts = np.concatenate([[0], ends[:-1]])
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(first.as_py() + starts), pa.array(ends - starts),
                     pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per written part: as many as the writing job had tasks.
    return stored.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("before")).alias("first"), "doc_ids", "segment").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
