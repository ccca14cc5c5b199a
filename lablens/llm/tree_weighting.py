"""Score texts with a byte model learned by context-tree weighting.

Each byte of a text is coded as eight yes-no decisions. For a decision, the
bytes before it form contexts of depth 0 to ``DEPTH``, a tree. Every context
has a Krichevsky-Trofimov estimate from its counts, and the tree mixes the
estimates of all depths, weighting a context by how well its own estimate
explains the training texts compared with those of the deeper ones. After
training the counts are frozen, so a decision's mixed probability is a constant
of the deepest context that is known.

The tree is never in one place. A byte and the ``DEPTH`` bytes before it are a
run; runs are counted in a table, which is dealt out by the last ``TOP`` + 1
context bytes, so that each group holds whole subtrees. Only the levels above
them, whose size is bounded by the byte combinations of UTF-8, pass through the
driver. Texts look up frequent runs and words in memory and all others by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lablens.llm.texts import SLICE_ROWS, map_texts, text_bytes
from lablens.session import reuse

DEPTH = 6
#: Deepest level of the tree that is put together from all groups.
TOP = 2
#: Frequent words and runs that every task holds; the others are looked up by a join.
FREQUENT_WORDS = 250_000
FREQUENT_RUNS = 2_000_000
#: Bits of a hash that address the table of frequent runs.
SLOT_BITS = 22
#: Bytes of text coded at once, runs sorted at once, and distinct runs whose subtrees are built at once.
PART_BYTES = 1_000_000
SORTED_RUNS = 8_000_000
GROUPED_RUNS = 30_000
#: Stands for the end of a document; no UTF-8 text holds this byte.
END = b"\xff"
#: Stands before a text.
START = b"\0" * DEPTH + b" "
SEED = 42


def _runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text with the DEPTH bytes before it as one number, and where each text begins.

    Texts are given as tokens. One space stands before each token; before the first one's, zeros.
    """
    joined = [b" ".join(tokens) for tokens in texts]
    codes = START + START.join(joined)
    lengths = np.array([len(text) for text in joined], np.int64)
    run = np.ndarray(len(codes) - DEPTH - 1, ">i8", codes, strides=(1,)).astype(np.int64) & _mask(DEPTH)
    coded = np.ones(len(run), bool)
    gaps = np.cumsum(lengths + len(START))[:-1] - len(START)
    coded[(gaps[:, None] + np.arange(len(START))).ravel()] = False
    return run[coded], np.cumsum(lengths) - lengths

def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""

    def log_gamma(x: np.ndarray) -> np.ndarray:
        shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
        x = x + 4
        return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class ContextTree:
    """For each depth, the sorted known decisions and the mixed probability that each is a one.

    A decision's key is its context's bytes, then a 1 and the bits of the
    current byte that are already coded.
    """

    keys: list[np.ndarray]
    chance: list[np.ndarray]

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each run given those before it."""
        distinct, place = np.unique(runs, return_inverse=True)
        total = np.zeros(len(distinct))
        for bit in range(8):
            key = _decision(distinct, bit)
            one, left = np.full(len(distinct), 0.5), np.arange(len(distinct))
            for depth in range(DEPTH, -1, -1):
                wanted, keys = key[left] & _mask(depth), self.keys[depth]
                if len(keys) and len(left):
                    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    hit = keys[at] == wanted
                    one[left[hit]] = self.chance[depth][at[hit]]
                    left = left[~hit]
            total += np.log10(np.where(distinct >> (7 - bit) & 1, one, 1 - one))
        return total[place]


def _decision(runs: np.ndarray, bit: int) -> np.ndarray:
    return runs >> 8 << 8 | 1 << bit | (runs & 0xFF) >> (8 - bit)


def _mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _counted_decisions(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The decisions that sorted distinct runs contain: keys, how often each was a one, and how often it was made."""
    if not len(runs):
        return runs, counts, counts
    keys, ones, both = [], [], []
    for bit in range(8):
        key = _decision(runs, bit)
        first = np.flatnonzero(np.diff(key, prepend=-1))
        keys.append(key[first])
        ones.append(np.add.reduceat(counts * (runs >> (7 - bit) & 1), first))
        both.append(np.add.reduceat(counts, first))
    order = np.argsort(np.concatenate(keys))
    return tuple(np.concatenate(part)[order] for part in (keys, ones, both))


@dataclass
class Level:
    """All known decisions of one depth: how often each was a one, how often it was made.

    ``deeper`` is the log probability that deeper contexts give to its outcomes (None at the deepest level).
    """

    keys: np.ndarray
    ones: np.ndarray
    both: np.ndarray
    deeper: np.ndarray | None = None

    @property
    def chance(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.both + 1)

    def parents(self, depth: int) -> Level:
        """The level above this one, which is at ``depth``."""
        weighted = own = _log_kt(self.both - self.ones, self.ones)
        if self.deeper is not None:
            weighted = np.logaddexp(own, self.deeper) - np.log(2)
        keys, place = np.unique(self.keys & _mask(depth - 1), return_inverse=True)
        return Level(keys, *(np.bincount(place, x, len(keys)) for x in (self.ones, self.both, weighted)))

    def own_weight(self) -> np.ndarray:
        """How much of what is left to a context and deeper ones its own estimate gets."""
        if self.deeper is None:
            return np.ones(len(self.keys))
        return 1 / (1 + np.exp(-np.clip(_log_kt(self.both - self.ones, self.ones) - self.deeper, -80, 80)))


@dataclass
class TreeTop:
    """The levels down to ``TOP``, with the mix settled there and the weight left for deeper contexts."""

    tree: ContextTree
    settled: np.ndarray
    left: np.ndarray


def _mix(levels: list[Level], top: TreeTop | None) -> TreeTop:
    """Mix the estimates from the first level down; ``top`` has the levels above."""
    tree = ContextTree([*top.tree.keys], [*top.tree.chance]) if top else ContextTree([], [])
    settled, left = (top.settled, top.left) if top else (np.zeros(1), np.ones(1))
    for level in levels:
        depth = len(tree.keys)
        above = tree.keys[-1] if depth else np.zeros(1, np.int64)
        parent = np.searchsorted(above, level.keys & _mask(depth - 1))
        settled, left = settled[parent], left[parent]
        tree.keys.append(level.keys)
        tree.chance.append(settled + left * level.chance)
        own = level.own_weight()
        settled, left = settled + left * own * level.chance, left * (1 - own)
    return TreeTop(tree, settled, left)


def _levels(level: Level, depth: int, least: int) -> list[Level]:
    """A level of this ``depth`` and those above it up to depth ``least``, the highest first."""
    levels = [level]
    for d in range(depth, least, -1):
        levels.insert(0, levels[0].parents(d))
    return levels


def _subtrees(runs: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The levels below ``TOP`` for sorted distinct runs."""
    return _levels(Level(*_counted_decisions(runs, counts)), DEPTH, TOP + 1)


def build_tree(runs: np.ndarray, counts: np.ndarray, top: TreeTop | None = None) -> ContextTree:
    """Mix the estimates of all depths for every decision that the sorted distinct runs contain.

    ``top`` has the upper levels of a tree of which these runs are a part.
    """
    levels = _subtrees(runs, counts)
    return _mix(levels, top or _mix(_levels(levels[0].parents(TOP + 1), TOP, 0), None)).tree


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _parts(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The tokens of texts, some ``PART_BYTES`` of text at a time."""
    part, size = [], 0
    for text in texts:
        part.append(_tokens(text))
        size += len(text)
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _word_keys(words: Iterator[bytes]) -> np.ndarray:
    """Hashes of words. They are negative, runs are not, so both fit in one table."""
    return np.frombuffer(b"".join(map(xxh64_digest, words, repeat(SEED))), ">i8").astype(np.int64) | np.int64(-1 << 63)


def count_keys(docs: DataFrame, text_col: str, learn: Column) -> DataFrame:
    """Every distinct word and run, and how often it occurs in the rows to ``learn`` from: ``key``, ``n``."""

    def counted(seen: Counter[bytes], others: set[bytes], runs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = [*seen, *(others - seen.keys())]
        every = np.concatenate(runs)
        runs.clear()
        every.sort()
        # Compared in place: a difference would take several times the memory.
        first = np.append(0, np.flatnonzero(every[1:] != every[:-1]) + 1)
        n = np.diff(first, append=len(every)) * (every[first] & 1)
        for keys, counts in ((_word_keys(words), np.array([seen[w] for w in words], np.int64)), (every[first] >> 1, n)):
            for start in range(0, len(keys), GROUPED_RUNS):
                end = start + GROUPED_RUNS
                yield pa.RecordBatch.from_arrays([pa.array(keys[start:end]), pa.array(counts[start:end])], names=["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        others: set[bytes] = set()
        runs: list[np.ndarray] = []
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                learned, texts = [bool(x) for x in rows.column(0).to_pylist()], text_bytes(rows.column(1))
                for flag in (True, False):
                    for part in _parts([t for t, x in zip(texts, learned) if x == flag]):
                        (seen if flag else others).update(chain.from_iterable(part))
                        # The last bit tells whether a run counts.
                        runs.append(_runs(part)[0] << 1 | flag)
                        if sum(map(len, runs)) >= SORTED_RUNS:
                            yield from counted(seen, others, runs)
                            seen.clear()
                            others.clear()
        if runs:
            yield from counted(seen, others, runs)
        pa.default_memory_pool().release_unused()

    return docs.select(learn, text_col).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def least_count(rows: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` rows reach or exceed."""
    # Counts are told apart up to 3 digits, so few groups come back however large the counts are.
    size = F.pow(F.lit(10), F.greatest(F.floor(F.log10("n")) - 2, F.lit(0)))
    grouped = rows.where("n > 0").groupBy((F.ceil(F.col("n") / size) * size).cast("long").alias("n")).count().collect()
    total, least = 0, 1 << 62
    for r in sorted(grouped, key=lambda r: -r.n):
        total += r["count"]
        if total > most:
            break
        least = r.n
    return least


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs and their counts, in parts that hold whole groups of rows that come group by group."""
    held, size = [], 0

    def part(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(rows[0])
        return rows[0][order], rows[1][order]

    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        size += batch.num_rows
        if size >= GROUPED_RUNS:
            rows = np.concatenate(held, axis=1)
            ends = np.flatnonzero(np.diff(rows[0] >> 8 & _mask(TOP)))
            cut = ends[-1] + 1 if len(ends) else 0
            if cut:
                yield part(rows[:, :cut])
            held, size = [rows[:, cut:]], rows.shape[1] - cut
    if size:
        yield part(np.concatenate(held, axis=1))


def score_runs(runs: DataFrame) -> DataFrame:
    """Learn the context tree from counted runs and score them: ``key``, ``n`` and ``value``, the log10 probability.

    Runs that were never counted (``n`` is 0) are scored but not learned from.
    """
    group = F.shiftright("key", 8).bitwiseAND(F.lit(_mask(TOP)))
    runs = runs.repartition(group).sortWithinPartitions(group)

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, n in _grouped(batches):
            level = _subtrees(run[n > 0], n[n > 0])[0].parents(TOP + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(level.keys), *(pa.array(x, pa.float64()) for x in (level.ones, level.both, level.deeper))],
                names=["key", "ones", "both", "deeper"])

    sums = runs.mapInArrow(roots, "key long, ones double, both double, deeper double").groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("ones", "both", "deeper"))).toArrow().sort_by("key")
    level = Level(*(sums.column(c).to_numpy() for c in ("key", "ones", "both", "deeper")))
    top = runs.sparkSession.sparkContext.broadcast(_mix(_levels(level, TOP, 0), None))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, n in _grouped(batches):
            tree = build_tree(run[n > 0], n[n > 0], top.value)
            yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(n), pa.array(tree.log10(run))], names=["key", "n", "value"])

    return runs.mapInArrow(score, "key long, n long, value double")


def _slots(runs: np.ndarray) -> np.ndarray:
    return (runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` keys are among the sorted ``keys``, and their values (0 for the others)."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = keys[at] == wanted
    return hit, np.where(hit, values[at], 0)


class FrequentRuns:
    """Frequent runs and their values in memory, most of them in a table by slot.

    The most frequent of the runs that share a slot has it; the others are in a sorted list.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(counts, kind="stable")
        runs, values = runs[order], values[order]
        owner, at = np.full(1 << SLOT_BITS, -1, np.int64), _slots(runs)
        owner[at] = np.arange(len(runs))
        placed = owner[at] == np.arange(len(runs))
        others = np.flatnonzero(~placed)
        others = others[np.argsort(runs[others])]
        self.__setstate__((runs[placed], values[placed], runs[others], values[others]))

    def __getstate__(self) -> tuple[np.ndarray, ...]:
        # Without the empty slots, which would be half of what every executor stores.
        used = self.keys >= 0
        return self.keys[used], self.values[used], self.other_keys, self.other_values

    def __setstate__(self, state: tuple[np.ndarray, ...]) -> None:
        runs, values, self.other_keys, self.other_values = state
        self.keys, self.values = np.full(1 << SLOT_BITS, -1, np.int64), np.zeros(1 << SLOT_BITS)
        self.keys[_slots(runs)], self.values[_slots(runs)] = runs, values

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are held, and their values (0 for the others)."""
        slot = _slots(runs)
        hit = self.keys[slot] == runs
        found = np.where(hit, self.values[slot], 0)
        missed = np.flatnonzero(~hit)
        hit[missed], found[missed] = _find(self.other_keys, self.other_values, runs[missed])
        return hit, found


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows to ``learn`` from.

    Adds to the columns ``keep``: ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigram model over words) and ``score`` (context-tree model).
    NULL and empty texts consist of the end token; repeated rows stay; an
    empty table gives an empty result.
    """
    keep = [c for c in docs.columns if c != text_col] if keep is None else keep
    counted = reuse(count_keys(docs, text_col, learn), "word-and-run-counts")
    total, distinct = counted.where("key < 0 and n > 0").select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = reuse(score_runs(counted.where("key >= 0")), "run-scores")
    words = counted.where("key < 0").withColumn("value", F.log10(F.col("n") + 1.0))
    least_word, least_run = least_count(words, FREQUENT_WORDS), least_count(runs, FREQUENT_RUNS)
    frequent = words.where(F.col("n") >= least_word).toArrow().sort_by("key")
    frequent_runs = runs.where(F.col("n") >= least_run).toArrow()
    held = docs.sparkSession.sparkContext.broadcast((
        frequent.column("key").to_numpy(), frequent.column("value").to_numpy(),
        FrequentRuns(*(frequent_runs.column(c).to_numpy() for c in ("key", "n", "value")))))

    def rare(keys: np.ndarray, hit: np.ndarray, first: np.ndarray) -> pa.Array:
        ends = np.append(np.cumsum(~hit) - ~hit, np.sum(~hit))[np.append(first, len(hit))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[~hit]))

    def look_up(texts: list[bytes]) -> list[pa.Array]:
        word_keys, gains, held_runs = held.value
        made = []
        for part in _parts(texts):
            lengths = np.array([len(tokens) for tokens in part], np.int64)
            first, word = np.cumsum(lengths) - lengths, _word_keys(chain.from_iterable(part))
            hit, gain = _find(word_keys, gains, word)
            run, begin = _runs(part)
            held_run, likely = held_runs.find(run)
            made.append([
                pa.array(lengths), pa.array(np.add.reduceat(hit.astype(np.int64), first)), pa.array(np.add.reduceat(gain, first)),
                pa.array(np.add.reduceat(likely, begin)),
                rare(word, hit, first), rare(run, held_run, begin)])
        return [pa.concat_arrays(column) for column in zip(*made)]

    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*keep).alias("row"),
                       F.col(text_col).alias("text"))
    found = reuse(map_texts(rows, "text", "n_tokens long, known long, gain double, likely double, rare_words array<long>, "
                            "rare_runs array<long>", look_up), "frequent-scores")
    is_word = F.col("key") < 0
    rest = found.select("number", F.explode(F.concat("rare_words", "rare_runs")).alias("key")).join(
        words.where(F.col("n") < least_word).unionByName(runs.where(F.col("n") < least_run)), "key").groupBy("number").agg(
        F.count(F.when(is_word & (F.col("n") > 0), 1)).alias("more_known"),
        F.sum(F.when(is_word, F.col("value"))).alias("more_gain"),
        F.sum(F.when(~is_word, F.col("value"))).alias("more_likely"))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0))

    return found.join(rest, "number", "left").select(
        "row.*", "n_tokens", both("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (both("gain") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        both("likely").alias("score"))
