"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics are cut into a few dozen intervals once; each level of a tree then
only needs sums per interval. Trees are full and of equal depth, so the whole
model is three arrays, and scoring walks all documents of a batch down one tree
at a time with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablens.llm.texts import map_texts

#: Labelled documents that training uses at most, drawn by a hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH, INTERVALS = 60, 4, 48
LEARNING_RATE, SMOOTHING, LEAST_ROWS = 0.2, 1.0, 10

#: Kinds of bytes whose shares are statistics.
BYTE_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n",
              b".,;:", b"!?", b"|", b"#*$%&<>", b"\"'()[]{}-_/\\@+=~^`", bytes(range(128, 256))]
KIND_OF = np.full(256, len(BYTE_KINDS), np.uint8)
for _kind, _members in enumerate(BYTE_KINDS):
    KIND_OF[list(_members)] = _kind
N_FEATURES = len(BYTE_KINDS) + 1 + 6


def document_statistics(text: bytes) -> np.ndarray:
    """Shares of byte kinds, length, word length, and how much words and lines repeat."""
    if not text.strip():
        return np.zeros(N_FEATURES, np.float32)
    kinds = np.bincount(KIND_OF[np.frombuffer(text, np.uint8)], minlength=len(BYTE_KINDS) + 1) / len(text)
    words, lines = text.split(), text.split(b"\n")
    follows = set(zip(words, words[1:]))
    return np.array([*kinds, np.log1p(len(text)), np.log1p(len(words)), len(text) / len(words),
                     len(set(words)) / len(words), len(follows) / len(words), len(set(lines)) / len(lines)], np.float32)


@dataclass
class BoostedTrees:
    """Trees as arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boost trees on the logistic loss. Without rows, every score is 0.5; with one label, close to it."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    model = BoostedTrees(start, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf, np.float32),
                         np.zeros((TREES, leaves)))
    if not len(rows):
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, INTERVALS + 1)[1:-1], axis=0, method="lower").astype(np.float32)
    binned = np.stack([np.searchsorted(np.unique(cuts[:, f]), rows[:, f]) for f in range(rows.shape[1])], axis=1)
    score, width = np.full(len(rows), start), rows.shape[1]
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, n = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * INTERVALS + binned
            sums = [np.cumsum(np.bincount(cell.ravel(), np.repeat(w, width), n * width * INTERVALS).reshape(
                n, width, INTERVALS), axis=2) for w in (slope, curve, np.ones(len(rows)))]
            (g, h, c), (tg, th, tc) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + SMOOTHING) + (tg - g)**2 / (th - h + SMOOTHING) - tg**2 / (th + SMOOTHING)
            gain[(c < LEAST_ROWS) | (tc - c < LEAST_ROWS)] = 0
            flat = gain.reshape(n, -1)
            best = flat.argmax(axis=1)
            for i in np.flatnonzero(flat[np.arange(n), best] > 1e-9):
                f, b = divmod(int(best[i]), INTERVALS)
                model.feature[tree, first + i], model.threshold[tree, first + i] = f, np.unique(cuts[:, f])[b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[tree][node]] > model.threshold[tree][node])
        leaf = node - inner
        model.value[tree] = LEARNING_RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + SMOOTHING)
        score += model.value[tree][leaf]
    return model


def train_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality") -> BoostedTrees:
    """Train on labelled documents, at most ``TRAINING_ROWS`` of them.

    Statistics of the drawn documents are computed by the executors; only
    they reach the driver. Labels other than 0 and 1 are ignored.
    """
    known = docs.select(F.col(id_col).alias("id")).join(
        labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), "id")
    drawn = known.distinct().orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    told = map_texts(texts, "text", "statistics array<float>",
                     lambda batch: [pa.array([document_statistics(t) for t in batch], pa.list_(pa.float32()))], ["id", "label"])
    rows = sorted(told.collect(), key=lambda r: (r.id, r.label, r.statistics))
    return fit_trees(np.array([r.statistics for r in rows], np.float32).reshape(-1, N_FEATURES),
                     np.array([r.label for r in rows], float))


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of good quality, to the columns ``keep`` of each row.

    NULL and empty texts have all statistics zero and are scored like others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text_col, "score double", lambda batch: [pa.array(
        sent.value.predict(np.stack([document_statistics(t) for t in batch])))], keep)
