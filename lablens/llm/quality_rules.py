"""Quality rules: a decision list learned from labelled text statistics.

Rules are found by sequential covering. A rule grows by adding the threshold
condition that gains most on two thirds of the labelled rows, is pruned back
on the last third, and the rows it covers are set aside before the next one.
Learning only needs counts per threshold, which Spark groups; the finished list
is one conditional column expression. No step runs Python on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablens.llm.texts import WORD, fold
from lablens.session import reuse

#: Thresholds tried per statistic, most conditions in a rule, most rules in a list.
THRESHOLDS = 24
MOST_CONDITIONS = 3
MOST_RULES = 8
#: Least share of poor texts, among held-back rows that a rule covers, for the rule to stay.
LEAST_PRECISION = 0.9

#: Statistics that rules may use, as expressions over the columns of text_statistics().
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "cast(n_dup_lines as double)",
}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, one row per input row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_marks`` (exclamation marks), ``n_capitals``, ``n_digits``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words``
    (words in runs of three that occur at least twice). A NULL text counts as
    empty.
    """
    text, words, runs = F.col("_text"), F.col("_words"), F.col("_runs")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.select(
        "doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        (F.length(text) - F.length(F.regexp_replace(text, WORD, ""))).alias("word_chars"),
        *(F.regexp_count(text, F.lit(pattern)).alias(name) for name, pattern in
          {"n_symbols": "[#*$%&|<>]", "n_marks": "!", "n_capitals": "[A-Z]", "n_digits": "[0-9]"}.items()),
        lines.alias("_lines"))
    rows = rows.select(
        "*", F.size("_words").alias("n_words"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.when(F.size(words) >= 3, F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).alias("_runs"))
    # Sorting the runs puts equal ones side by side.
    rows = rows.select("*", F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.array_sort(F.transform(
        runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))
    ordered = F.col("_sorted")
    twice = F.filter(ordered, lambda r, k: r["h"].eqNullSafe(F.get(ordered, k - 1)["h"])
                     | r["h"].eqNullSafe(F.get(ordered, k + 1)["h"]))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda r: r["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"])
    counts = ["n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_digits", "n_dup_lines"]
    return rows.select("doc_id", *(F.col(c).cast("long").alias(c) for c in counts),
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


@dataclass(frozen=True)
class Condition:
    """A statistic above, or not above, a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    """Whether a row meets all conditions of a rule."""
    held = F.lit(True)
    for condition in rule:
        held = held & condition.holds()
    return held


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]], poor: int, good: int) -> Condition | None:
    """The condition with the highest information gain for finding poor rows, from counts per threshold interval."""
    intervals = [
        F.struct(F.lit(name).alias("feature"),
                 sum((F.expr(FEATURES[name]) > cut).cast("int") for cut in cuts).alias("interval"))
        for name, cuts in thresholds.items() if cuts]
    counted: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in thresholds}
    for r in rows.select("poor", F.explode(F.array(*intervals)).alias("at")).groupBy("at").agg(
            F.sum("poor").alias("poor"), F.count("*").alias("n")).collect():
        counted[r["at"].feature][r["at"].interval] = (r.poor, r.n - r.poor)
    best, best_gain = None, 0.0
    before = math.log2(poor / (poor + good))
    for name, cuts in sorted(thresholds.items()):
        for i, cut in enumerate(cuts):
            over = [sum(c[side] for k, c in counted[name].items() if k > i) for side in (0, 1)]
            for above, (p, n) in ((True, over), (False, (poor - over[0], good - over[1]))):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                if gain > best_gain + 1e-9:
                    best, best_gain = Condition(name, above, cut), gain
    return best


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Ordered rules that recognise poor texts.

    ``labelled`` has the columns of text_statistics() and ``quality`` (0 poor,
    1 good; other rows are ignored). All of it is used; only counts reach the
    driver. Without poor texts the list is empty.
    """
    known = labelled.where(F.col("quality").isin(0, 1)).withColumns(
        {"poor": 1 - F.col("quality"), "held_back": fold(F.col("doc_id"), 3) == 0})
    known = reuse(known.repartition(max(1, known.sparkSession.sparkContext.defaultParallelism)), "labelled-statistics")
    steps = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    cuts = known.groupBy("poor").agg(
        *(F.percentile_approx(F.expr(e), steps).alias(n) for n, e in FEATURES.items())).collect()
    thresholds = {n: sorted({c for row in cuts for c in row[n] or []}) for n in FEATURES}

    rules: list[Rule] = []
    left = known
    while len(rules) < MOST_RULES:
        rule: Rule = ()
        while len(rule) < MOST_CONDITIONS:
            grown = left.where(~F.col("held_back") & covers(rule))
            poor, n = grown.select(F.coalesce(F.sum("poor"), F.lit(0)), F.count("*")).first()
            if not poor or poor == n or not (condition := _best_condition(grown, thresholds, poor, n - poor)):
                break
            rule = (*rule, condition)
        if not rule:
            break
        held = left.where("held_back").select(*(
            F.coalesce(F.sum(F.when(covers(rule[:k]), value)), F.lit(0)) for k in range(1, len(rule) + 1)
            for value in (F.col("poor"), F.lit(1)))).first()
        worth = [((2 * held[2 * k] - held[2 * k + 1]) / max(1, held[2 * k + 1]), -k) for k in range(len(rule))]
        kept = -max(worth)[1]
        if held[2 * kept] < LEAST_PRECISION * held[2 * kept + 1] or not held[2 * kept]:
            break
        rules.append(rule[:kept + 1])
        left = left.where(~covers(rules[-1]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a row meets, from 1; NULL for rows that meet none."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(covers(rule), number).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated runs; ``rule`` is the text of the first learned
    rule that a document meets; ``kept`` is false for both. Labels (``doc_id``,
    ``quality``) without a document are ignored; a NULL text has no words and
    fails.
    """
    statistics = reuse(text_statistics(docs), "text-statistics")
    rules = learn_rules(statistics.join(labels.select("doc_id", "quality"), "doc_id"))
    names = F.array(*(F.lit(" and ".join(map(str, r))) for r in rules)).cast("array<string>")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.withColumns({"base_failed": failed, "met": verdict(rules)}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("met").isNull()).alias("kept"), F.get(names, F.col("met") - 1).alias("rule"))
