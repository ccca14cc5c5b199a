"""Texts that one can turn into another with a few edits, found without comparing all pairs.

A text is cut into one segment more than edits are allowed. Whatever the edits,
one segment stays whole and moves by no more places than there are edits. So
segments of the shorter text are joined with the pieces of the longer one that
stand near the same place, and only those pairs are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, at: Column, count: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``at`` of a text of that length."""
    size, longer = F.floor(length / count), length % count
    # The last segments are one letter longer if the length isn't a multiple.
    return at * size + F.greatest(at - (count - longer), F.lit(0)), size + (at >= count - longer).cast("int")


def _cut(text: Column, start: Column, size: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), size.cast("int"))


def near_texts(texts: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """(text_a, text_b, edits): each pair of different texts at most ``max_edits`` edits apart, once.

    An edit inserts, deletes or replaces one letter. NULL texts take no part.
    """
    count = max_edits + 1
    distinct = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    length, numbers = F.length("text"), F.sequence(F.lit(0), F.lit(max_edits))

    def own(at: Column) -> Column:
        return F.struct(length.alias("length"), at.alias("segment"), _cut(F.col("text"), *_segment(length, at, count)).alias("piece"))

    def pieces(other: Column, at: Column) -> Column:
        start, size = _segment(other, at, count)
        places = F.sequence(F.greatest(start - max_edits, F.lit(0)), F.least(start + max_edits, length - size))
        return F.when(size <= length - F.greatest(start - max_edits, F.lit(0)), F.transform(places, lambda p: F.struct(
            other.alias("length"), at.alias("segment"), _cut(F.col("text"), p, size).alias("piece"))))

    lengths = F.sequence(F.greatest(length - max_edits, F.lit(0)), length)
    near = F.flatten(F.transform(lengths, lambda n: F.flatten(F.filter(F.transform(numbers, lambda i: pieces(n, i)), lambda p: p.isNotNull()))))
    shorter = distinct.select(F.col("text").alias("text_a"), F.inline(F.transform(numbers, own)))
    longer = distinct.select(F.col("text").alias("text_b"), F.inline(F.array_distinct(near)))
    edits = F.levenshtein("text_a", "text_b", max_edits)
    once = (F.length("text_a") < F.length("text_b")) | (F.col("text_a") < F.col("text_b"))
    found = shorter.join(longer, ["length", "segment", "piece"]).where(once & (edits > 0))
    return found.select("text_a", "text_b", edits.alias("edits")).distinct()
