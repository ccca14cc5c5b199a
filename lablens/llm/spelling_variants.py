"""Spelling variants: words that differ by one letter, each pointed to its most common form.

Comparing every word with every other is quadratic. Instead, letters are
hashed to a few symbols, which turns words into short strings over a small
alphabet. Two words at one edit have reduced strings at one edit or none, so the
neighbourhood of each word's reduced string is written out and joined with the
reduced strings of all words. The join checks the words themselves, so only
true neighbours leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablens.operators.graph import chain_roots
from lablens.session import reuse

#: Runs of basic and Western European letters.
WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What letters are hashed to. More symbols give fewer false candidates and more strings to join.
SYMBOLS = "abcdefgh"
#: Longer words are matched by their ends: one edit leaves the first or the last END_LETTERS letters as they were.
LONGEST = 64
END_LETTERS = 32


def reduced(word: Column) -> Column:
    """The word with each letter hashed to one of ``SYMBOLS``."""
    letters = F.filter(F.split(word, ""), lambda c: c != "")
    symbol = F.transform(letters, lambda c: F.substring(F.lit(SYMBOLS), F.pmod(F.xxhash64(c), F.lit(len(SYMBOLS))).cast("int") + 1, 1))
    return F.array_join(symbol, "")


def later_edits(text: Column) -> Column:
    """The strings over ``SYMBOLS`` at one edit from ``text`` that are shorter, or have a later symbol in one place.

    Of two strings at one edit exactly one is in the other's list, so insertions
    and earlier symbols needn't be written out.
    """
    left = lambda i: F.substring(text, F.lit(1), i)
    right = lambda i: F.substring(text, i + 1, F.length(text))
    places = F.sequence(F.lit(0), F.length(text) - 1)
    later = lambda i: F.filter(F.lit(list(SYMBOLS)), lambda s: s > F.substring(text, i + 1, F.lit(1)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(later(i), lambda s: F.concat(left(i), s, right(i + 1)))))
    deleted = F.transform(places, lambda i: F.concat(left(i), right(i + 1)))
    return F.array_distinct(F.concat(replaced, deleted))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near): all ordered pairs of distinct words at exactly one edit."""
    def matched(left: DataFrame, right: DataFrame) -> DataFrame:
        others = right.select(F.col("word").alias("near"), "key")
        return left.join(others, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near")

    letters, once = F.length("word"), F.col("word") < F.col("near")
    short = reuse(words.where(letters <= LONGEST).select("word", reduced(F.col("word")).alias("text")), "reduced-words")
    hashed = short.select("word", F.xxhash64("text").alias("key"))
    edited = short.select("word", F.explode(later_edits(F.col("text"))).alias("text")).select("word", F.xxhash64("text").alias("key"))
    ends = F.array(F.concat(F.lit("^"), F.substring("word", 1, END_LETTERS)), F.concat(F.lit("$"), F.substring("word", -END_LETTERS, END_LETTERS)))
    long = words.where(letters >= LONGEST).select("word", F.explode(ends).alias("key"))
    some_long = F.greatest(letters, F.length("near")) > LONGEST
    found = matched(edited, hashed).union(matched(hashed, hashed).where(once)).union(
        matched(long, long).where(once & some_long).distinct())
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return found.select(F.inline(both))


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Each word of the texts with its number of occurrences ``n``; only A-Z are put in lower case."""
    words = F.regexp_extract_all(F.translate(text_col, CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    long_enough = F.filter(words, lambda w: F.length(w) >= min_letters)
    counts = docs.select(F.explode(long_enough).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def group_spellings(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of the texts with its more common spelling, if it has one.

    Words have at least ``min_letters`` letters and ``min_count`` occurrences.
    Near words differ by exactly one inserted, deleted or replaced letter.
    ``form`` is the near word of largest count, the first in code-point order among
    equals, if it occurs at least ``ratio`` times as often; else NULL. ``root``
    follows forms to the last one and is the word itself if it has none.

    Returns word, form, root, n, n_near, form_n. NULL and empty texts have no
    words; repeated rows count again; other columns are ignored; an empty table
    gives an empty result.
    """
    words = reuse(count_words(docs, text_col, min_letters, min_count), "words")
    near = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    common = -F.col("best.minus") >= ratio * F.col("n")
    formed = reuse(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.minus")).alias("form_n")), "word-forms")
    roots = chain_roots(formed.select(F.col("word").alias("id"), F.col("form").alias("parent")))
    return formed.join(roots.select(F.col("id").alias("word"), "root"), "word").select("word", "form", "root", "n", "n_near", "form_n")
