"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins.  Boosting goes round the features, and each
time adds a small tree on one feature to that feature's table of bin scores;
then it does the same for the pairs of features that explain most of what is
left.  A score is a sum of table entries, so the whole model can be read, and
scoring is a few array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from weft.llm.labels import SAMPLE_ROWS, held_out, learning_rows
from weft.llm.textops import BYTE_CODE, prefix_hash, shingles, slices, span_hash, text_bytes, words

BINS = 24
PAIR_BINS = 8
ROUNDS = 150
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.15

_CLASSES = ("capitals", "small", "digits", "full_stops", "commas", "shouts", "bars", "symbols", "other_marks", "lines")
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _chars, _name in ((range(33, 127), "other_marks"), (range(65, 91), "capitals"), (range(97, 123), "small"),
                      (range(48, 58), "digits"), (b".", "full_stops"), (b",", "commas"), (b"!?", "shouts"),
                      (b"|", "bars"), (b"#*$%&<>{}=~^@_\\", "symbols"), (b"\n", "lines")):
    _CLASS[list(_chars)] = _CLASSES.index(_name)
FEATURES = (*_CLASSES, "log_words", "word_length", "new_shingles", "new_words", "longest_word")


def features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for every text: character classes as shares of
    the bytes, and the length, variety and repetition of words.  All are 0 for
    an empty text."""
    data, bounds = text_bytes(column)
    out = np.zeros((len(column), len(FEATURES)))
    if not len(data):
        return out
    size = np.maximum(np.diff(bounds), 1)
    kind = _CLASS[data]
    for k in range(len(_CLASSES)):
        out[:, k] = np.diff(np.append(0, np.cumsum(kind == k))[bounds]) / size
    start, end, at = words(data, bounds)
    n = np.diff(at)
    hashes = span_hash(prefix_hash(data, BYTE_CODE), start, end)
    runs, run_at = shingles(hashes, at)
    length = np.append(0, np.cumsum(end - start))
    out[:, -5] = np.log1p(n)
    out[:, -4] = np.diff(length[at]) / np.maximum(n, 1)
    for i in np.flatnonzero(n):
        out[i, -3] = len(np.unique(runs[run_at[i]:run_at[i + 1]])) / (run_at[i + 1] - run_at[i])
        out[i, -2] = len(np.unique(hashes[at[i]:at[i + 1]])) / np.sqrt(n[i])
        out[i, -1] = np.log1p((end[at[i]:at[i + 1]] - start[at[i]:at[i + 1]]).max())
    return out


def _step(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree with up to ``leaves`` leaves on ordered bins: the value it adds to each."""
    cuts = [0, len(gradient)]
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))

    def gain(a: int, b: int) -> np.ndarray:
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    while len(cuts) <= leaves:
        best = max(((gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:], strict=False)
                    for m in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    return np.repeat([(g[b] - g[a]) / (w[b] - w[a] + 1.0) for a, b in zip(cuts, cuts[1:], strict=False)], np.diff(cuts))


@dataclass
class AdditiveModel:
    """Bin edges and score tables; tables of pairs have one axis for each feature."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"), np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the single features in turn, then the ``PAIRS`` best pairs.

    With one kind of label only, or no rows, the score is the same for all.
    """
    def cut(column: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)
    model = AdditiveModel([cut(c, BINS) for c in x.T], [cut(c, PAIR_BINS) for c in x.T])
    rate = (y.sum() + 1) / (len(y) + 2)
    model.base = float(np.log(rate / (1 - rate)))
    if len(np.unique(y)) < 2:
        return model
    binned = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T, strict=True)]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.base)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)
    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, w = slope()
            added = RATE * _step(np.bincount(binned[k], g, len(table)), np.bincount(binned[k], w, len(table)))
            table += added
            total += added[binned[k]]

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)
        return rough[i] * shape[1] + rough[j], shape
    g, w = slope()

    def left(pair: tuple[int, int]) -> float:
        at, _ = cells(*pair)
        return float(np.sum(np.bincount(at, g) ** 2 / (np.bincount(at, w) + 5.0)))
    best = sorted(combinations(range(x.shape[1]), 2), key=left, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros(cells(*pair)[1]) for pair in best}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            at, shape = cells(*pair)
            g, w = slope()
            grad, weight = (np.bincount(at, v, table.size).reshape(shape) for v in (g, w))
            rows = _step(grad.sum(1), weight.sum(1), 2)
            added = np.zeros(shape)
            for value in np.unique(rows):
                own = rows == value
                added[own] = _step(grad[own].sum(0), weight[own].sum(0), 2)
            table += RATE * added
            total += RATE * added.ravel()[at]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents; only their features reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.record_batch([b["id"], b["label"], pa.array(list(features(b["text"])), pa.list_(pa.float64()))],
                                  names=["id", "label", "x"])
    found = learning_rows(docs, labels, label, rows).select("id", "label", "text").mapInArrow(
        run, "id bigint, label int, x array<double>").toPandas().sort_values("id", kind="stable")
    x = np.array(found["x"].tolist()).reshape(-1, len(FEATURES))
    return fit(x, found["label"].to_numpy(float))


def scores(docs: DataFrame, model: AdditiveModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all of them, unless given) and a
    quality ``score`` from 0 to 1, row by row.

    A null text is scored as an empty one.  A column called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in keep or docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.record_batch([*(b[c] for c in keep), pa.array(shared.value.score(features(b["text"])))],
                                  names=[*keep, "score"])
    schema = StructType([*(docs.schema[c] for c in keep), StructField("score", DoubleType())])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def classified(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row."""
    scored = scores(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), train(docs, labels), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
