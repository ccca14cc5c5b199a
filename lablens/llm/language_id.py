"""Language identification by prediction by partial matching (PPM) over bytes.

For each language, context trees of zero to two preceding bytes hold how often
each byte followed. A byte seen in the longest context is coded there; an
unseen one costs an escape and is coded in the next shorter context, down to
equal shares for all 256 bytes (escape method C, without exclusions). The
statistics are frozen after learning, so the code length of every three-byte
run is a constant: it is computed once, and a text's code length in all
languages is a sum of table rows. The language with the shortest code wins.

Runs are counted and valued in Spark tables. Only totals per pair of bytes pass
through the driver; tasks hold the values of frequent runs, within a fixed
amount of memory for any number of languages, and look up others by a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.llm.texts import SLICE_ROWS, map_texts, text_bytes
from lablens.llm.tree_weighting import least_count
from lablens.session import reuse

UNDETERMINED = "und"
#: Bytes coded in one numpy step, and bytes whose runs are counted at once.
BLOCK = 1 << 17
COUNTED_BYTES = 1 << 22
#: Values of frequent runs that every task holds, over all languages.
HELD_VALUES = 1 << 23


def _runs(text: bytes) -> np.ndarray:
    """Each byte with its two predecessors as one number; two spaces precede the text."""
    values = np.frombuffer(b"  " + text.lower(), np.uint8).astype(np.int32)
    return (values[:-2] << 16) | (values[1:-1] << 8) | values[2:]


def count_runs(texts: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """How often each three-byte run occurs per language: ``lang``, ``run``, ``n``."""

    def counted(groups: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, members in groups.items():
            runs, n = np.unique(np.concatenate(members), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(n)], names=["lang", "run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                groups: dict[str, list[np.ndarray]] = {}
                held = 0
                for lang, text in zip(part.column(0).to_pylist(), text_bytes(part.column(1))):
                    groups.setdefault(lang, []).append(_runs(text))
                    held += len(text)
                    if held >= COUNTED_BYTES:
                        yield from counted(groups)
                        groups, held = {}, 0
                yield from counted(groups)
        pa.default_memory_pool().release_unused()

    rows = texts.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
    return rows.mapInArrow(count, "lang string, run int, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


@dataclass
class HeldRuns:
    """Code lengths (natural log probabilities) that every task holds, one column per language.

    ``known`` lists frequent runs and ``costs`` their rows; a run never seen in a
    language costs ``escape[context]`` plus ``short[last two bytes]`` there.
    """

    langs: list[str]
    known: np.ndarray
    costs: np.ndarray
    escape: np.ndarray
    short: np.ndarray

    def places(self) -> np.ndarray:
        """For each run its row of ``costs``, or -1: 64 MB, so only held while a batch is scored."""
        place = np.full(1 << 24, -1, np.int32)
        place[self.known] = np.arange(len(self.known), dtype=np.int32)
        return place

    def score(self, text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of a text in each language, and its other runs, taken as never seen."""
        total, others = np.zeros(len(self.langs)), []
        runs = _runs(text)
        for at in range(0, len(runs), BLOCK):
            some = runs[at:at + BLOCK]
            rows = places[some]
            new = some[rows < 0]
            total += self.costs[rows[rows >= 0]].sum(axis=0, dtype=np.float64)
            total += (self.escape[new >> 8] + self.short[new & 0xFFFF]).sum(axis=0, dtype=np.float64)
            others.append(new)
        return total, np.concatenate(others) if others else runs


@dataclass
class LanguageModel:
    """What tasks hold, and the table of all runs: ``run``, ``n`` and ``gains``.

    ``gains`` lists the languages (``lang``, their number) in which the run was seen and
    what its log probability there has over that of a run never seen (``gain``).
    """

    held: HeldRuns
    runs: DataFrame


def _coded(counts: np.ndarray, shorter: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Log probabilities of bytes in a context, by escape to the shorter one where the count is 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = np.log(counts / (total + kinds))
    return np.where(counts > 0, seen, _escape(total, kinds) + shorter)


def _escape(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(total > 0, np.log(kinds / (total + kinds)), 0.0)


def learn_languages(texts: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from all labelled texts; repeated rows count each time, an empty table teaches no language.

    Counts per pair of bytes and language reach the driver, and values of
    frequent runs up to ``HELD_VALUES``, however large the corpus.
    """
    counted = reuse(count_runs(texts, lang_col, text_col), "language-runs")
    ends = counted.groupBy("lang", F.col("run").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    begins = counted.groupBy("lang", F.shiftright("run", 8).alias("pair")).agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    langs = sorted(ends.column("lang").unique().to_pylist())
    number = {lang: i for i, lang in enumerate(langs)}

    def table(rows: pa.Table, name: str) -> np.ndarray:
        filled = np.zeros((1 << 16, len(langs)))
        filled[rows.column("pair").to_numpy(), [number[x] for x in rows.column("lang").to_pylist()]] = rows.column(name).to_numpy()
        return filled

    pair = table(ends, "n").reshape(256, 256, len(langs))
    one = pair.sum(0)
    short = _coded(one, np.full(one.shape, -np.log(256)), one.sum(0), (one > 0).sum(0))
    short = _coded(pair, short[None], pair.sum(1)[:, None], (pair > 0).sum(1)[:, None]).reshape(1 << 16, len(langs))
    total, kinds = table(begins, "n"), table(begins, "kinds")
    escape = _escape(total, kinds)
    sent = texts.sparkSession.sparkContext.broadcast((number, total + kinds, escape, short))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, scale, escape, short = sent.value
        for batch in batches:
            lang = np.array([number[x] for x in batch.column(0).to_pylist()], np.int32)
            run, n = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            gain = np.log(n / scale[run >> 8, lang]) - escape[run >> 8, lang] - short[run & 0xFFFF, lang]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(lang), pa.array(gain)], names=["run", "n", "lang", "gain"])
        pa.default_memory_pool().release_unused()

    runs = reuse(counted.select("lang", "run", "n").mapInArrow(value, "run int, n long, lang int, gain double").groupBy("run").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("lang", "gain")).alias("gains")), "run-values")
    least = least_count(runs, HELD_VALUES // max(1, len(langs)))
    frequent = runs.where(F.col("n") >= least).select("run", F.inline("gains")).toArrow()
    known, row = np.unique(frequent.column("run").to_numpy(), return_inverse=True)
    costs = (escape[known >> 8] + short[known & 0xFFFF]).astype(np.float32)
    costs[row, frequent.column("lang").to_numpy()] += frequent.column("gain").to_numpy()
    return LanguageModel(HeldRuns(langs, known, costs, escape.astype(np.float32), short.astype(np.float32)), runs)


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None,
                     ) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns ``keep`` of each row.

    ``score`` is the probability of the predicted language, all learned
    languages being equally likely beforehand; ties go to the first in
    alphabetical order. A text that is NULL or has no letter, or any text if
    nothing was learned, gets ``und`` and score 0. Repeated rows stay; an
    empty table gives an empty result.
    """
    keep = [c for c in docs.columns if c != text_col] if keep is None else keep
    sent = docs.sparkSession.sparkContext.broadcast(model.held)

    def look_up(texts: list[bytes]) -> list[pa.Array]:
        held, places = sent.value, sent.value.places()
        made = [held.score(text, places) if held.langs and _has_letter(text) else (None, None) for text in texts]
        return [pa.array([fit for fit, _ in made], pa.list_(pa.float64())),
                pa.array([others for _, others in made], pa.list_(pa.int32()))]

    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*keep).alias("row"),
                       F.col(text_col).alias("text"))
    found = reuse(map_texts(rows, "text", "fit array<double>, others array<int>", look_up), "language-scores")
    more = found.select("number", F.explode("others").alias("run")).groupBy("number", "run").agg(F.count("*").alias("times")).join(
        model.runs.select("run", "gains"), "run").select("number", "times", F.inline("gains")).groupBy("number", "lang").agg(
        F.sum(F.col("times") * F.col("gain")).alias("gain")).groupBy("number").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "gain"))).alias("more"))
    fit = F.transform("fit", lambda x, i: x + F.coalesce(F.col("more")[i], F.lit(0.0)))
    told = found.join(more, "number", "left").select("row", fit.alias("fit")).withColumn("best", F.array_max("fit"))
    langs = F.array(*map(F.lit, model.held.langs)).cast("array<string>")
    others = F.aggregate("fit", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best")))
    return told.select(
        "row.*",
        F.coalesce(F.get(langs, (F.array_position("fit", F.col("best")) - 1).cast("int")), F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(1 / others, F.lit(0.0)).alias("score"))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose language is identified with at least probability ``least``, with all their columns.

    Equal texts share a verdict, so the rejected texts' digests are enough to leave documents out.
    """
    digest = F.coalesce(F.md5(text_col), F.lit(""))
    told = predict_language(docs.select(digest.alias("digest"), F.col(text_col).alias("text")), model)
    rejected = reuse(told.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least)).select(
        F.col("digest").alias("rejected digest")).distinct(), "rejected-texts")
    return docs.join(rejected, digest == rejected["rejected digest"], "left_anti")
