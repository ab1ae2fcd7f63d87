"""Near-duplicate passages through compact windows.

A passage's signature is its lowest shingle hash under several hash functions.
A shingle at the root of a Cartesian tree over the hashes is the lowest of
every passage that contains it and stays inside its subtree; such a compact
window stands for all those passages at once, and only about one shingle in
25 has a window that is long enough.

Common phrases stand in many unrelated passages, so a window is also known by
what surrounds its lowest shingle: the lowest hash a little to the left and a
little to the right.  A passage reaches far enough to one side of each of its
shingles.  Every window is joined to the earliest text with the same lowest
shingle and the same surroundings on a side, so each distinct surrounding of
a phrase is linked however many texts share the phrase.  Where the windows of
enough hash functions overlap, the two passages are compared shingle by shingle,
through 32 bits of each shingle's hash.
The hash functions run in rounds, whose shuffles are let go one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.rows import NO_ID, identified
from weft.llm.storage import stored
from weft.llm.textops import (
    LOWER_CODE,
    SHINGLE_WORDS,
    mix,
    prefix_hash,
    shingles,
    slices,
    span_hash,
    text_bytes,
    window_minima,
    words,
)
from weft.operators.scratch import Scratch, let_go

MIN_WORDS = 50
HASHES, ROUND = 12, 4  # two passages at the least similarity agree in fewer than ENOUGH with a probability below 0.0001
_SLOTS = 16  # for the number of the hash function in a name
_NEAR, _AWAY = 11, 22  # the shingles on each side that count as surroundings
ENOUGH = 2
SIMILARITY = 0.8
BLOCK_BYTES = 12 << 20
_SHORTEST = MIN_WORDS - SHINGLE_WORDS + 1
_SEARCHED = _SHORTEST - 6  # a little less, as overlaps of windows can fall short of the passage
_FAR = 1023
_WINDOW = "name bigint, doc bigint, tag bigint, place bigint, around int"
_MEETING = "doc bigint, tag bigint, of bigint, of_tag bigint, hash int, first int, last int, shift int"


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(column)
    start, end, at = words(data, bounds)
    return shingles(span_hash(prefix_hash(data, LOWER_CODE), start, end), at)


def _reach(value: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Index of the nearest lower value before each one (its left ancestor in
    the Cartesian tree), or the last index of ``limit`` where there is none."""
    at = np.arange(len(value)) - 1
    while True:
        go = np.flatnonzero((at >= limit) & (value[at] >= value))
        if not len(go):
            return np.maximum(at, limit - 1)
        at[go] = at[at[go]]


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, function: int) -> tuple[np.ndarray, ...]:
    """Place of each lowest shingle under one hash function, its window's first
    and last shingle, and its document's index; windows shorter than the
    shortest passage are left out."""
    value = mix(hashes ^ np.uint64(0x5851F42D4C957F2D * (function + 1) & ((1 << 64) - 1)))
    at, _, _ = window_minima(value, bounds, _SEARCHED, _SEARCHED)
    doc = np.searchsorted(bounds, at, "right") - 1
    # Every ancestor of a node with a long window has a longer one, so these nodes make a tree of their own.
    own = value[at]
    begin = np.searchsorted(doc, doc, "left")
    before = _reach(own, begin)
    first = np.where(before >= begin, at[before] + 1, bounds[doc])
    size = len(at)
    finish = size - np.searchsorted(doc, doc, "right")
    after = size - 1 - _reach(own[::-1], finish[::-1])[::-1]
    last = np.where(after < size - finish, at[np.minimum(after, size - 1)] - 1, bounds[doc + 1] - 1) if size else at
    return at, first, last, doc


def lowest_nearby(hashes: np.ndarray) -> np.ndarray:
    """Lowest value of every run of shingles as long as one side's surroundings."""
    lowest, width, done = mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)), _AWAY - _NEAR + 1, 1
    while done < width and len(lowest):
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    return lowest


def surroundings(lowest: np.ndarray, bounds: np.ndarray, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """What lies to the left and to the right of each shingle in ``at``, as two
    numbers of 16 bits; 0 where the document ends before."""
    if not len(lowest):
        return np.zeros(len(at), np.int64)
    sides = []
    for start, inside in ((at - _AWAY, at - _AWAY >= bounds[doc]), (at + _NEAR, at + _AWAY < bounds[doc + 1])):
        own = (mix(lowest[np.clip(start, 0, len(lowest) - 1)]) % np.uint64(65535)).astype(np.int64) + 1
        sides.append(np.where(inside, own, 0))
    return sides[0] << 16 | sides[1]


def _windows(functions: range):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            hashes, bounds = _shingles(b["text"])
            lowest, out = lowest_nearby(hashes), []
            for k in functions:
                at, first, last, doc = compact_windows(hashes, bounds, k)
                place = (at - bounds[doc]) << 20 | np.minimum(at - first, _FAR) << 10 | np.minimum(last - at, _FAR)
                name = (mix(hashes[at]) & ~np.uint64(_SLOTS - 1)) | np.uint64(k)
                around = surroundings(lowest, bounds, at, doc).astype(np.uint32).view(np.int32)
                out.append((name.view(np.int64), b["doc"].to_numpy()[doc], b["tag"].to_numpy()[doc], place, around))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                  names=["name", "doc", "tag", "place", "around"])
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair every window, in order, with the first ones of its name that have the
    same surroundings on the left or on the right, where those are other texts'.
    One with new surroundings on both sides, as in an edited passage, is paired
    with the first window of the name.

    Of the name that a batch ends with, only these first windows are held, at
    most one for each surrounding.
    """
    held = None
    for b in batches:
        if not b.num_rows:
            continue
        own = [c.to_numpy() for c in b.columns]
        known = len(held[0]) if held else 0
        name, doc, tag, place, around = columns = [np.append(x, y) for x, y in zip(held, own, strict=True)] if held else own
        group = np.cumsum(np.append(True, name[1:] != name[:-1]))
        row, found, keep = np.arange(len(name)), [], []
        for side in (around.view(np.uint32) >> 16, around.view(np.uint32) & 0xFFFF):
            _, first, inverse = np.unique(group << 16 | side.astype(np.int64), return_index=True, return_inverse=True)
            found.append(np.where(side > 0, first[inverse], row)[known:])
            keep.append(first[(group[first] == group[-1]) & (side[first] > 0)])
        begin = np.searchsorted(group, group[-1])
        held = [c[np.unique(np.append(np.concatenate(keep), begin))] for c in columns]
        new = row[known:]
        start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[group - 1][known:]
        found[0] = np.where((found[0] == new) & (found[1] == new), start, found[0])
        pair, of = np.append(new, new), np.append(*found)
        use = (doc[pair] != doc[of]) | (tag[pair] != tag[of])
        use[len(new):] &= found[0] != found[1]
        pair, of = pair[use], of[use]
        where = place >> 20
        before = np.minimum((place[pair] >> 10) & _FAR, (place[of] >> 10) & _FAR)
        after = np.minimum(place[pair] & _FAR, place[of] & _FAR)
        columns = (doc[pair], tag[pair], doc[of], tag[of], name[pair] & (_SLOTS - 1), where[pair] - before, where[pair] + after,
                   where[pair] - where[of])
        yield pa.record_batch([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64,) * 4 + (np.int32,) * 4, strict=True)],
                              names=[f.split()[0] for f in _MEETING.split(", ")])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where windows of enough hash functions of two texts overlap.

    The rows of two texts come one after another.
    """
    held = None
    for b in _ending(batches):
        columns = held or []
        if b is not None:
            own = [c.to_numpy() for c in b.columns]
            columns = [np.append(x, y) for x, y in zip(held, own, strict=True)] if held else own
        if not columns or not len(columns[0]):
            continue
        new = np.append(True, np.any([c[1:] != c[:-1] for c in columns[:4]], axis=0))
        at = np.append(np.flatnonzero(new), len(new))
        if b is not None:
            held = [c[at[-2]:] for c in columns]
            at = at[:-1]
        if len(at) > 1:
            pair, *found = _overlaps(at, *(c[:at[-1]].astype(np.int64) for c in columns[4:]))
            yield pa.record_batch([*(pa.array(c[at[pair]]) for c in columns[:4]), *(pa.array(c.astype(np.int32)) for c in found)],
                                  names=_PAIR_NAMES)


def _overlaps(at: np.ndarray, which: np.ndarray, first: np.ndarray, last: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, ...]:
    """Index of a pair of texts, and the first and last shingle of a stretch in
    both.  The windows of a pair lie between two neighbours in ``at``.

    ``shift`` may differ a little inside a passage, by words that one text has
    more than the other.
    """
    pair = np.repeat(np.arange(len(at) - 1), np.diff(at))
    start = np.minimum.reduceat(first, at[:-1])
    order = np.lexsort((first, pair))
    order = order[np.diff(at)[pair] >= ENOUGH]
    pair, which, first, last, shift = (x[order] for x in (pair, which, first, last, shift))
    # Running maxima start anew with every pair, as a later pair's values are higher.
    base, need = pair << 32, first + _SEARCHED - 1
    others, reach = np.zeros(len(pair), np.int64), last
    for function in np.unique(which):
        own = which == function
        end = np.maximum.accumulate(np.where(own, last, -1) + base) - base
        over = ~own & (end >= need)
        others += over
        reach = np.where(over, np.maximum(reach, end), reach)
    hit = (others >= ENOUGH - 1) & (last >= need)
    pair, first, reach, shift, base = (x[hit] for x in (pair, first, reach, shift, base))
    if not len(pair):
        return (pair,) * 5
    reach = np.maximum.accumulate(reach + base) - base
    begin = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (first[1:] > reach[:-1])))
    finish = np.append(begin[1:], len(pair)) - 1
    low, high = np.minimum.reduceat(shift, begin), np.maximum.reduceat(shift, begin)
    pair, first, last = pair[begin], first[begin], reach[finish]
    first = np.where(np.append(True, pair[1:] != pair[:-1]), start[pair], first)
    return pair, first, last, first - high, last - low


_PAIR = "doc bigint, tag bigint, of bigint, of_tag bigint, first int, last int, of_first int, of_last int"
_PAIR_NAMES = [f.split()[0] for f in _PAIR.split(", ")]


def _ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def alike(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int, float]]:
    """Stretches of ``own`` that nearly repeat in ``other``: first and last
    shingle and the share of shingles that both have, at least ``SIMILARITY``."""
    shared = np.isin(own, other)
    at = np.flatnonzero(shared)
    # A long break ends a stretch, so that chance matches far away do not take unrelated text along.
    todo = [(int(p[0]), int(p[-1]) + 1) for p in np.split(at, np.flatnonzero(np.diff(at) > 3 * SHINGLE_WORDS) + 1) if len(p)]
    out = []
    while todo:
        a, z = todo.pop()
        if z - a < _SHORTEST:
            continue
        # The longest stretch that begins and ends with a shared shingle and whose gains do not sum below 0.
        part = shared[a:z]
        score = np.append(0, np.cumsum(np.where(part, 1 - SIMILARITY, -SIMILARITY)))
        after = np.maximum.accumulate(np.where(np.append(False, part), score, -np.inf)[::-1])[::-1]
        end = np.searchsorted(-after, 1e-9 - score[:-1], "right") - 1
        length = np.where(part, end - np.arange(z - a), 0)
        i = int(np.argmax(length))
        if length[i] >= _SHORTEST:
            first, last = a + i, a + int(end[i])
            out.append((first, last - 1, float(np.mean(shared[first:last]))))
            todo += [(a, first), (last, z)]
    return sorted(out)


def near_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """:func:`found_passages` by document id, null for null."""
    found = found_passages(identified(docs), block_bytes)
    return found.select(_id("doc").alias("doc_id"), "first_word", "last_word", _id("of").alias("source_doc_id"), "similarity")


def found_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each passage of at least ``MIN_WORDS`` words that nearly
    repeats one of an earlier document.

    ``docs`` come from :func:`identified`.  Columns: ``doc, tag``; ``first_word`` and ``last_word`` (from 0, the last included);
    ``of``, the earlier document; ``similarity``, the share of the
    passage's five-word shingles that the source's passage has.  Words are runs
    of anything but ASCII white space, without the case of A-Z.  Null and
    short texts have no passages.  Documents are ordered by id (null first),
    those that share an id by a digest of their text; equal rows are one
    document.
    """
    scratch, rounds = Scratch(docs.sparkSession, "meetings"), []
    for k in range(0, HASHES, ROUND):
        windows = docs.select("doc", "tag", "text").mapInArrow(_windows(range(k, min(k + ROUND, HASHES))), _WINDOW)
        rounds.append(scratch.keep(windows.repartition("name").sortWithinPartitions("name", "doc", "tag", "place")
                                   .mapInArrow(_meetings, _MEETING)))
        let_go(docs.sparkSession)
    meetings = scratch.together(rounds)
    texts_met = ("doc", "tag", "of", "of_tag")  # their rows only have to come together, and one number sorts faster than four
    pairs = stored(meetings.repartition(*texts_met).sortWithinPartitions(F.xxhash64(*texts_met))
                   .mapInArrow(_candidates, _PAIR).withColumn("pair", F.xxhash64(*_PAIR_NAMES)), "passages")
    scratch.drop(*rounds)
    let_go(docs.sparkSession)
    sides = pairs.select("pair", F.explode(F.array(
        F.struct("doc", "tag", "first", "last", F.lit(True).alias("own")),
        F.struct(F.col("of").alias("doc"), F.col("of_tag").alias("tag"), F.col("of_first").alias("first"),
                 F.col("of_last").alias("last"), F.lit(False).alias("own")))).alias("s")).select("pair", "s.*")

    def read(texts: pa.Table, sides: pa.Table) -> pa.Table:
        place: dict[tuple[int, int], int] = {}
        for i, k in enumerate(zip(texts["doc"].to_pylist(), texts["tag"].to_pylist(), strict=True)):
            place[k] = i
        rows = sorted((place[d, t], p, a, z, own) for p, d, t, a, z, own in zip(*(
            sides[c].to_pylist() for c in ("pair", "doc", "tag", "first", "last", "own")), strict=True) if (d, t) in place)
        out, at, hashes = [], -1, np.zeros(0, np.uint64)
        for i, pair, first, last, own in rows:
            if i != at:
                at, hashes = i, _shingles(pa.array([texts["text"][i].as_py()], pa.large_string()))[0]
            out.append((pair, own, (hashes[max(first, 0):last + 1] >> np.uint64(32)).astype(np.uint32).tobytes()))
        return pa.table({"pair": pa.array([o[0] for o in out], pa.int64()), "own": pa.array([o[1] for o in out], pa.bool_()),
                         "shingles": pa.array([o[2] for o in out], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, tag, of, first, own, other in zip(*(c.to_pylist() for c in b.columns), strict=True):
                for a, z, share in alike(np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32)):
                    rows.append((doc, tag, max(first, 0) + a, max(first, 0) + z + SHINGLE_WORDS - 1, of, share))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    *(pa.int64(),) * 5, pa.float64()), strict=True)],
                    names=["doc", "tag", "first_word", "last_word", "of", "similarity"])

    sets = in_blocks(docs, sides, block_bytes, read, "pair bigint, own boolean, shingles binary")
    sets = stored(sets, "passage-shingles")
    let_go(docs.sparkSession)
    own = sets.where("own").select("pair", F.col("shingles").alias("mine")).dropDuplicates(["pair"])
    other = sets.where("not own").select("pair", F.col("shingles").alias("theirs")).dropDuplicates(["pair"])
    return pairs.join(own, "pair").join(other, "pair").select("doc", "tag", "of", "first", "mine", "theirs").mapInArrow(
        compare, "doc bigint, tag bigint, first_word bigint, last_word bigint, of bigint, similarity double")


def without_near_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with every passage of :func:`found_passages` cut out of ``text``.

    Every row stays, with all its columns; the first text with a passage keeps it.
    """
    named = identified(docs)
    cuts = (found_passages(named, block_bytes).groupBy("doc", "tag")
            .agg(F.collect_list(F.struct("first_word", "last_word")).alias("cuts")))
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = b["text"].to_pylist()
            for i, spans in enumerate(b["cuts"].to_pylist()):
                if spans:
                    data, bounds = text_bytes(pa.array([texts[i]], pa.large_string()))
                    start, end, _ = words(data, bounds)
                    gone = np.zeros(len(data), bool)
                    for span in spans:
                        gone[start[span["first_word"]]:end[min(span["last_word"], len(end) - 1)]] = True
                    texts[i] = data[~gone].tobytes().decode()
            yield pa.record_batch([pa.array(texts, b["text"].type) if c == "text" else b[c] for c in columns], names=columns)
    joined = named.join(cuts, ["doc", "tag"], "left")
    return joined.select(*columns, "cuts").mapInArrow(cut, docs.schema)


def _id(name: str) -> Column:
    return F.when(F.col(name) != NO_ID, F.col(name))


def in_blocks(docs: DataFrame, rows: DataFrame, block_bytes: int, run, schema: str) -> DataFrame:
    """Bring texts and the rows about them together, some ``block_bytes`` of text at a time."""
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64("doc", "tag"), F.lit(blocks)).cast("int").alias("block")
    texts = docs.select("doc", "tag", F.coalesce("text", F.lit("")).alias("text"), block)
    return (texts.repartition(int(blocks), "block").groupBy("block")
            .cogroup(rows.select("*", block).groupBy("block")).applyInArrow(run, schema))
