"""Pairs of rows whose sequences are equal or differ at one position.

Comparing every sequence with every other is quadratic. Instead, each
distinct sequence of length L is written out L times, once with each
position blanked; two equally long sequences differ at exactly one position
if and only if they agree after blanking that position, so a plain equi-join
on the blanked text finds every such pair exactly once (at the position
where they differ). Equal sequences are paired by a join on the sequence
itself. The blanked join works on distinct sequences; ids are attached only
to the sequence pairs found, so a sequence shared by many rows is blanked
and compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands in for the blanked position; not an amino-acid letter.
BLANK = "\u0000"


def blanked_keys(seqs: DataFrame) -> DataFrame:
    """(seq, masked): every distinct sequence once per position, that position blanked."""
    exploded = seqs.select("seq", F.explode(F.sequence(F.lit(1), F.length("seq"))).alias("_pos"))
    masked = F.concat(
        F.expr("substring(seq, 1, _pos - 1)"),
        F.lit(BLANK),
        F.expr("substring(seq, _pos + 1)"),
    )
    return exploded.select("seq", masked.alias("masked"))


def one_off_pairs(df: DataFrame, id_col: str, seq_col: str) -> DataFrame:
    """Unordered pairs of distinct ids whose sequences are equally long and
    differ in at most one position.

    ``df`` holds at most one sequence per id. Returns ``id_a`` < ``id_b``,
    their sequences ``seq_a`` and ``seq_b`` and ``mismatches`` (0 or 1).
    Rows with a NULL sequence take no part.
    """
    rows = df.where(F.col(seq_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(seq_col).alias("seq")).distinct()
    seqs = rows.select("seq").distinct()
    keys = blanked_keys(seqs.where(F.length("seq") > 0))
    left = keys.select(F.col("seq").alias("_s1"), "masked")
    right = keys.select(F.col("seq").alias("_s2"), "masked")
    near = left.join(right, "masked").where(F.col("_s1") < F.col("_s2")).select(
        "_s1", "_s2", F.lit(1).alias("mismatches"))
    same = seqs.select(F.col("seq").alias("_s1"), F.col("seq").alias("_s2"), F.lit(0).alias("mismatches"))
    a = rows.select(F.col("id").alias("_i1"), F.col("seq").alias("_s1"))
    b = rows.select(F.col("id").alias("_i2"), F.col("seq").alias("_s2"))
    pairs = near.unionByName(same).join(a, "_s1").join(b, "_s2")
    # Rows sharing one sequence meet in both orders (and with themselves); keep one.
    pairs = pairs.where((F.col("mismatches") == 1) | (F.col("_i1") < F.col("_i2")))
    swap = F.col("_i1") > F.col("_i2")
    return pairs.select(
        F.when(swap, F.col("_i2")).otherwise(F.col("_i1")).alias("id_a"),
        F.when(swap, F.col("_i1")).otherwise(F.col("_i2")).alias("id_b"),
        F.when(swap, F.col("_s2")).otherwise(F.col("_s1")).alias("seq_a"),
        F.when(swap, F.col("_s1")).otherwise(F.col("_s2")).alias("seq_b"),
        F.col("mismatches").cast("int").alias("mismatches"),
    )
