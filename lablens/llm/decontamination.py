"""Find benchmark items inside documents: MinHash containment search.

An item counts as leaked into a document that holds at least ``threshold`` of
its word shingles. Items are partitioned by size; an item of a size class is
represented by its k smallest shingle hashes, with k just above the number of
shingles that a leaked copy may lack, so every leak contains at least one of
them. Documents are read once: their shingle hashes are tested against a bit
table of those minima, and only documents with a hit are verified, by exact
comparison of shingle texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lablens.llm.texts import map_texts
from lablens.session import reuse

#: Bits of a hash that address the bit tables. They bound what is sent to the
#: executors (4 MB a table); a large benchmark only causes more exact checks.
TABLE_BITS = 22


def _shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One 64-bit hash per run of ``length`` words (one for all words if there are fewer)."""
    hashes = np.frombuffer(b"".join(map(xxh64_digest, words)), np.uint64)
    runs = max(1, len(words) - length + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(length, len(words))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + runs]
        mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def benchmark_shingles(items: DataFrame, id_col: str, text_col: str, length: int, threshold: float) -> DataFrame:
    """The distinct shingles of each item: ``item_id``, ``shingle``, ``slot`` (its bit), ``probe`` and ``size``.

    ``probe`` marks the smallest hashes of an item, as many as its size class needs.
    """

    def shingles(texts: list[bytes]) -> list[pa.Array]:
        rows = []
        for text in texts:
            words = text.lower().split()
            hashes = _shingle_hashes(words, length) if words else np.zeros(0, np.uint64)
            found = {b" ".join(words[i:i + length]): int(h) for i, h in enumerate(hashes)}
            upper = 1 << max(0, len(found) - 1).bit_length()
            probes = math.floor((1 - threshold) * upper + 1e-9) + 1
            ranked = sorted(found.items(), key=lambda x: (x[1], x[0]))
            rows.append([{"shingle": s, "slot": h >> (64 - TABLE_BITS), "probe": i < probes, "size": len(found)}
                         for i, (s, h) in enumerate(ranked)])
        return [pa.array(rows, pa.list_(pa.struct([("shingle", pa.binary()), ("slot", pa.int64()),
                                                   ("probe", pa.bool_()), ("size", pa.int64())])))]

    # Rows that repeat an item's id with another text are items of their own.
    texts = items.select(F.col(id_col).alias("item_id"), F.xxhash64(text_col).alias("item"),
                         F.col(text_col).alias("text")).distinct()
    found = map_texts(texts, "text", "s array<struct<shingle:binary,slot:long,probe:boolean,size:long>>", shingles)
    return found.select("item_id", "item", F.inline("s"))


def _bit_table(slots: DataFrame) -> np.ndarray:
    table = np.zeros(1 << TABLE_BITS, bool)
    table[[r.slot for r in slots.select("slot").distinct().collect()]] = True
    return np.packbits(table)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", length: int = 5,
               threshold: float = 0.8) -> DataFrame:
    """Benchmark items leaked into documents, one row per document and item.

    Returns ``doc_id``, ``item_id``, ``containment`` (share of the item's
    shingles that the document holds) and ``document_key`` (a hash of id and
    text that tells rows with equal ids apart). Texts are compared as
    lower-case (A-Z) words. An item of fewer than ``length`` words is found
    only in a document that consists of the same words. NULL and empty texts
    on either side never match; repeated rows are reported once; empty tables
    give an empty result.
    """
    shingles = reuse(benchmark_shingles(items, item_id_col, item_text_col, length, threshold), "benchmark-shingles")
    packed = _bit_table(shingles.where("probe")), _bit_table(shingles)
    sent = docs.sparkSession.sparkContext.broadcast(packed)

    def hits(texts: list[bytes]) -> list[pa.Array]:
        probes, every = (np.unpackbits(t).view(bool) for t in sent.value)
        rows: list[list[bytes]] = []
        for text in texts:
            words = text.lower().split()
            found: set[bytes] = set()
            if words:
                slots = _shingle_hashes(words, length) >> np.uint64(64 - TABLE_BITS)
                if probes[slots].any():
                    found = {b" ".join(words[i:i + length]) for i in np.flatnonzero(every[slots])}
            rows.append(list(found))
        return [pa.array(rows, pa.list_(pa.binary()))]

    keyed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("document_key"),
                        F.col(text_col).alias("text"))
    held = map_texts(keyed, "text", "found array<binary>", hits).where(F.size("found") > 0)
    held = held.select("doc_id", "document_key", F.explode("found").alias("shingle"))
    shared = held.join(shingles, "shingle").groupBy("doc_id", "document_key", "item_id", "item", "size").agg(
        F.countDistinct("shingle").alias("common"), F.max("probe").alias("probed"))
    found = shared.where(F.col("probed") & (F.col("common") >= threshold * F.col("size") - 1e-9))
    return found.groupBy("doc_id", "document_key", "item_id").agg(
        F.max(F.col("common") / F.col("size")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents into which no benchmark item has leaked, with all their columns."""
    leaked = reuse(find_leaks(docs, items, id_col, text_col).select("document_key").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("document_key"))
    return rows.join(leaked, "document_key", "left_anti").select("row.*")
