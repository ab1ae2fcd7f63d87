"""Toxic passages and documents by a linear-chain conditional random field.

Only whole documents are labelled, so the token labels to learn from are made
first: in a toxic document, the words that toxic documents use far more often
than others.  The chain then learns how such words, their neighbours and the
state of the token before speak for a toxic token.  The forward-backward
algorithm gives every token's probability, and a document's score rests on
their sum and their maximum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.labels import SAMPLE_ROWS, held_out, learning_rows
from weft.llm.textops import LOWER_CODE, prefix_hash, slices, span_hash, text_bytes, words

STEM = 5
SURE = 7.0  # standard deviations above the share that chance would give
STRETCH = 512
_MARKS = np.ones(256, bool)
_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), ord("'")]] = False


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, start and end byte of each run of letters and digits, and the
    documents' bounds in them.

    A token has two names without case, the hashes of the word and of its
    first ``STEM`` bytes, which inflected forms share.
    """
    data, bounds = text_bytes(column)
    start, end, at = words(data, bounds, _MARKS)
    prefix = prefix_hash(data, LOWER_CODE)
    names = np.stack([span_hash(prefix, start, end), ~span_hash(prefix, start, np.minimum(end, start + STEM))], axis=1)
    return names, start - np.repeat(bounds[:-1], np.diff(at)), \
        end - np.repeat(bounds[:-1], np.diff(at)), at


def chain(step: np.ndarray) -> np.ndarray:
    """Row vectors ``v[t] ~ v[t-1] @ step[t]`` from ``v = (1, 1)``, each scaled to sum 1.

    The tokens are cut into stretches that are worked on side by side: first
    each stretch's whole effect, then its vectors from the state it starts in.
    """
    n = len(step)
    rows = -(-n // STRETCH)
    padded = np.concatenate([step, np.broadcast_to(np.eye(2), (rows * STRETCH - n, 2, 2))])
    side = np.ascontiguousarray(padded.reshape(rows, STRETCH, 2, 2).transpose(1, 2, 3, 0))
    effect = np.repeat(np.eye(2)[:, :, None], rows, axis=2)
    for m in side:
        effect = np.stack([effect[:, 0] * m[0, j] + effect[:, 1] * m[1, j] for j in (0, 1)], axis=1)
        effect /= effect.sum(axis=(0, 1))
    now = np.ones((2, rows))
    for k in range(1, rows):
        v = now[:, k - 1] @ effect[:, :, k - 1]
        now[:, k] = v / v.sum()
    out = np.empty((STRETCH, 2, rows))
    for t, m in enumerate(side):
        now = now[0] * m[0] + now[1] * m[1]
        now /= now.sum(axis=0)
        out[t] = now
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


@dataclass
class ToxicChain:
    """Weights of the chain and of the document score.

    ``lexicon`` holds sorted word hashes; the last row of the weight arrays is
    for all other words.
    """

    lexicon: np.ndarray
    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    transition: np.ndarray
    document: np.ndarray

    def index(self, names: np.ndarray) -> np.ndarray:
        """Row of each token's weights: its word's or else its stem's."""
        at = np.searchsorted(self.lexicon, names)
        at = np.where(np.append(self.lexicon, 0)[at] == names, at, len(self.lexicon))
        return np.minimum(np.where(at[:, 0] < len(self.lexicon), at[:, 0], at[:, 1]), len(self.lexicon))

    def marginals(self, word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each token is toxic, and that it and the one before are in each pair of states."""
        if not len(word):
            return np.zeros(0), np.zeros((0, 2, 2))
        first = np.zeros(len(word), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        last = np.append(first[1:], True)
        energy = self.own[word] + np.where(first, 0, self.before[np.append(0, word[:-1])]) \
            + np.where(last, 0, self.after[np.append(word[1:], 0)])
        step = np.where(first[:, None, None], 1.0, np.exp(self.transition))
        step[:, :, 1] *= np.exp(np.clip(energy, -30, 30))[:, None]
        forward = chain(step)
        backward = np.ones_like(forward)
        backward[:-1] = chain(step[:0:-1].transpose(0, 2, 1))[::-1]
        both = forward * backward
        pair = np.append([[1.0, 1.0]], forward[:-1], axis=0)[:, :, None] * step * backward[:, None, :]
        pair *= ~first[:, None, None] / pair.sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pair

    def evidence(self, p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Constant, logarithm of the expected toxic tokens, and highest probability, by document."""
        out = np.zeros((len(bounds) - 1, 3))
        out[:, 0] = 1
        some = np.diff(bounds) > 0
        if some.any():
            at = bounds[:-1][some]
            out[some, 1] = np.log1p(np.add.reduceat(p, at))
            out[some, 2] = np.maximum.reduceat(p, at)
        return out


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return w


def fit(names: np.ndarray, bounds: np.ndarray, y: np.ndarray, steps: int = 40) -> ToxicChain:
    """Make token labels from document labels, then train the chain by
    gradient ascent and the document score by logistic regression.

    Without labelled documents, or without telling words, every token and
    every document gets the same score.
    """
    n_docs = max(len(y), 1)
    doc = np.repeat(np.arange(len(y)), np.diff(bounds))
    seen, word = np.unique(names, return_inverse=True)
    once = np.unique(word.reshape(-1, 2) * n_docs + doc[:, None])
    toxic = np.bincount(once // n_docs, np.append(y, 0)[once % n_docs], len(seen))
    all_ = np.bincount(once // n_docs, minlength=len(seen))
    share = (y.sum() + 1) / (len(y) + 2)
    score = np.where(toxic * 2 > all_, (toxic - all_ * share) / np.sqrt(all_ * share * (1 - share)), 0)
    lexicon = seen[score > SURE]
    n = len(lexicon) + 1
    model = ToxicChain(lexicon, *(np.zeros(n) for _ in range(3)), np.zeros((2, 2)), np.zeros(3))
    word = model.index(names)
    tagged = (word < n - 1) & (np.append(y, 0)[doc] > 0)
    if tagged.any():
        first = np.zeros(len(word), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        inner, state = np.flatnonzero(~first), tagged.astype(int)
        truth = np.bincount(state[inner - 1] * 2 + state[inner], minlength=4).reshape(2, 2)
        weights = [model.own, model.before, model.after, model.transition]
        pace = [np.full_like(w, 1e-6) for w in weights]
        model.own[:] = -3.0
        for _ in range(steps):
            p, pair = model.marginals(word, bounds)
            error = tagged - p
            slopes = [np.bincount(word, error, n), np.bincount(word[inner - 1], error[inner], n),
                      np.bincount(word[inner], error[inner - 1], n), truth - pair.sum(axis=0)]
            for w, s, total in zip(weights, slopes, pace, strict=True):
                s = s - 0.05 * w
                total += s ** 2
                w += s / np.sqrt(total)
    x = model.evidence(model.marginals(word, bounds)[0], bounds)
    model.document = _logistic(x, y) if len(y) else np.zeros(3)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS // 4) -> ToxicChain:
    """Fit on at most ``rows`` labelled documents; their word hashes reach the driver, not their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            names, _, _, at = tokens(b["text"])
            yield pa.record_batch([b["id"], b["label"], pa.array([names[i:j].tobytes() for i, j in zip(at, at[1:], strict=False)],
                                                                 pa.binary())], names=["id", "label", "words"])
    found = learning_rows(docs, labels, label, rows).select("id", "label", "text").mapInArrow(
        run, "id bigint, label int, words binary").toPandas().sort_values("id", kind="stable")
    found = found.drop_duplicates("words")  # copies are no further evidence
    names = np.frombuffer(b"".join(found["words"]), np.uint64).reshape(-1, 2)
    bounds = np.append(0, np.cumsum(found["words"].map(len).to_numpy(np.int64) // 16))
    return fit(names, bounds, found["label"].to_numpy(float))


def scores(docs: DataFrame, model: ToxicChain) -> DataFrame:
    """``doc_id, score, spans`` of every row: the chance that the text is toxic,
    and its toxic tokens as ``start, end`` byte offsets with their probability.
    A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for b in slices(batches):
            names, start, end, at = tokens(b["text"])
            p, _ = model.marginals(model.index(names), at)
            score = 1 / (1 + np.exp(-np.clip(model.evidence(p, at) @ model.document, -30, 30)))
            hit = np.flatnonzero(p >= 0.5)
            spans = pa.StructArray.from_arrays([pa.array(start[hit]), pa.array(end[hit]), pa.array(p[hit])], ["start", "end", "p"])
            yield pa.record_batch([b["doc_id"], pa.array(score), pa.ListArray.from_arrays(
                pa.array(np.searchsorted(hit, at), pa.int32()), spans)], names=["doc_id", "score", "spans"])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint, p: double>>")


def classified(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted, spans`` of every row."""
    return scores(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
