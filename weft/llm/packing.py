"""Packing tokenised documents into sequences of a fixed length.

Only the lengths of the pieces matter for packing, and there are at most
``capacity`` different ones, so the whole problem is a table of counts by
length, however many documents there are.  A solution is a list of bin
patterns (the lengths put into one sequence) with the number of sequences made
by each.  A grouping genetic algorithm improves it on several islands, which
exchange their best solutions; then every piece takes a place of its length.
"""

from __future__ import annotations

import json
import random
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm.storage import stored
from weft.llm.textops import slices

CAPACITY = 2048
END_ID = 0
CACHED_PARTS = 2_000_000
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

Bins = list[tuple[tuple[int, ...], int]]


class WordTokenizer:
    """Token ids of a text, remembered by blank-delimited part.

    The tokenizer drops white space before it looks at words, so the parts
    between blanks are independent.  Parts of Latin-1 characters, which need
    no normalisation but lower case, go straight to its merge table; any other
    part goes through the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = iter(range(256, 512))
        self.alphabet = {b: chr(b if b in shown else next(hidden)) for b in range(256)}
        self.known: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        shown = word if word.isascii() else "".join(map(self.alphabet.__getitem__, word.encode()))
        out = self.words[word] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(shown)])
        return out

    def part(self, part: str) -> bytes:
        if len(self.known) >= CACHED_PARTS:
            self.known, self.words = {"": b""}, {}
        if part.isascii() and part.isalpha():
            part_words = [part.lower()]
        elif max(part) <= "ÿ" and "µ" not in part and part.isprintable():
            part_words = _WORDS.findall(part.lower())
        else:
            out = self.known[part] = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
            return out
        words = self.words
        out = self.known[part] = b"".join([words[w] if w in words else self.word(w) for w in part_words])
        return out

    def __call__(self, text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            return b"".join([known[p] if p in known else self.part(p) for p in parts])


_loaded: dict[int, WordTokenizer] = {}


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document and the end id, cut where longer than ``capacity``.

    ``vocabulary`` is the text of a tokenizer file.  Columns: ``doc_id``,
    ``piece`` (from 0), ``start``, ``length``, ``ids`` (little-endian unsigned
    32-bit integers), and ``part, place``, which number the pieces of each
    length.  A null text is empty and gives one piece, the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _loaded:
            _loaded[key] = WordTokenizer(shared.value)
        tokenize, seen, part = _loaded[key], Counter(), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        for b in slices(batches):
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist(), strict=True):
                ids = tokenize(text or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(own) // 4, own, part, seen[len(own)]))
                    seen[len(own)] += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids", "part", "place"])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, place bigint")


def best_fit(counts: dict[int, int], capacity: int, rng: random.Random | None = None) -> Bins:
    """Fill bins one pattern at a time: the longest piece left, or now and then
    another with ``rng``, and then always the longest that still fits."""
    left = {n: c for n, c in counts.items() if c > 0}
    sizes, bins = sorted(left), []
    while sizes:
        first = sizes[-1] if rng is None or rng.random() < 0.7 else rng.choice(sizes)
        pattern, used, room = [first], Counter([first]), capacity - first
        while (at := bisect_right(sizes, room)) > 0:
            while at and left[sizes[at - 1]] <= used[sizes[at - 1]]:
                at -= 1
            if not at:
                break
            size = sizes[at - 1]
            take = min(room // size, left[size] - used[size])
            pattern += [size] * take
            used[size] += take
            room -= size * take
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
                sizes.remove(n)
        bins.append((tuple(sorted(pattern, reverse=True)), times))
    return bins


def cost(bins: Bins, capacity: int) -> tuple[int, float]:
    """Number of bins and, between equals, how evenly full they are (fuller bins are better)."""
    return sum(t for _, t in bins), -sum(t * (sum(p) / capacity) ** 2 for p, t in bins)


def crossover(mother: Bins, father: Bins, counts: dict[int, int], capacity: int, rng: random.Random) -> Bins:
    """Inject the father's well-filled bins whole, keep the mother's bins that
    still find all their pieces, and best-fit the pieces this displaces."""
    left, child = Counter(counts), Counter()
    full = [(p, t) for p, t in father if sum(p) == capacity and rng.random() < 0.5]
    for pattern, times in full + sorted(mother, key=lambda b: -sum(b[0])):
        if sum(pattern) < 0.98 * capacity:
            continue
        used = Counter(pattern)
        times = min(times, *(left[n] // k for n, k in used.items()))
        if times > 0:
            child[pattern] += times
            for n, k in used.items():
                left[n] -= k * times
    for pattern, times in best_fit(left, capacity, rng):
        child[pattern] += times
    return list(child.items())


def evolve(counts: dict[int, int], capacity: int, population: list[Bins], seed: int,
           size: int = 4, generations: int = 6) -> list[Bins]:
    """One island's generations; returns its population, best first."""
    rng = random.Random(seed)
    least = -(-sum(n * c for n, c in counts.items()) // capacity)
    population = population or [best_fit(counts, capacity)]
    while len(population) < size:
        population.append(best_fit(counts, capacity, rng))
    for _ in range(generations):
        population.sort(key=lambda b: cost(b, capacity))
        if cost(population[0], capacity)[0] <= least:
            break
        a, b = rng.sample(range(len(population)), 2)
        population[-1:] = [crossover(population[min(a, b)], population[max(a, b)], counts, capacity, rng),
                           crossover(population[0], population[b], counts, capacity, rng)]
        population = sorted(population, key=lambda b: cost(b, capacity))[:size]
    return sorted(population, key=lambda b: cost(b, capacity))


def solve(spark, counts: dict[int, int], capacity: int = CAPACITY, islands: int = 4, epochs: int = 3) -> Bins:
    """Evolve islands in parallel; after every epoch each sends its best
    solution to the next island.  Solutions hold patterns, never documents."""
    if not counts:
        return []
    least = -(-sum(n * c for n, c in counts.items()) // capacity)
    populations: list[list[Bins]] = [[] for _ in range(islands)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for island, seed, population in frame.itertuples(index=False):
                found = evolve(counts, capacity, [[(tuple(p), t) for p, t in bins] for bins in json.loads(population)], seed)
                yield pd.DataFrame({"island": [island], "population": [json.dumps(found)]})

    for epoch in range(epochs):
        rows = [(i, epoch * islands + i, json.dumps(p)) for i, p in enumerate(populations)]
        found = (spark.createDataFrame(rows, "island int, seed int, population string").repartition(islands, "island")
                 .mapInPandas(run, "island int, population string").collect())
        populations = [[[(tuple(p), t) for p, t in bins] for bins in json.loads(r.population)]
                       for r in sorted(found, key=lambda r: r.island)]
        best = [p[0] for p in populations]
        if min(cost(b, capacity)[0] for b in best) <= least:
            break
        populations = [[*p[:-1], best[i - 1]] for i, p in enumerate(populations)]
    return min(best, key=lambda b: cost(b, capacity))


def pack(table: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of a stored table of :func:`pieces` its ``sequence_id``
    and ``offset``.

    ``table`` is read more than once, so it must be a stored table.
    """
    spark = table.sparkSession
    sizes = table.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    starts: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = Counter(), 0
    for pattern, times in solve(spark, counts, capacity):
        offset = 0
        for length in pattern:
            starts.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    slots = {n: tuple(np.array(c, np.int64) for c in zip(*s, strict=True)) for n, s in starts.items()}
    shared = spark.sparkContext.broadcast(slots)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            rank = (frame["before"] + frame["place"]).to_numpy()
            for length, rows in frame.groupby("length").indices.items():
                first, base, at = shared.value[length]
                k = np.searchsorted(first, rank[rows], "right") - 1
                sequence[rows], offset[rows] = base[k] + rank[rows] - first[k], at[k]
            yield frame.drop(columns=["part", "place", "before"]).assign(sequence_id=sequence, offset=offset)

    kept = [f"`{n}` {t}" for n, t in table.dtypes if n not in ("part", "place")]
    return table.join(before, ["part", "length"]).select(*table.columns, "before").mapInPandas(
        run, ", ".join([*kept, "sequence_id bigint", "offset bigint"]))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack all documents: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset`` for every piece; an empty table gives none."""
    digests = pieces(docs, vocabulary, capacity).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return pack(stored(digests, "pieces"), capacity)
