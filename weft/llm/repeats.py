"""Removal of long repeated byte strings by sorting sampled suffixes.

A byte goes when a string of ``LENGTH`` bytes over it also starts earlier in
the corpus.  Sorting the suffixes of every byte would need many times the
input in storage, so only sampled suffixes are sorted, and what holds for them
is induced for the bytes around them:

1. Each string of ``LENGTH`` bytes is represented by the lowest-hashed
   ``GRAM``-byte string in it, its anchor.  Equal strings have equal anchors,
   and neighbouring strings mostly share one, so about one suffix in 32 is
   kept, with the name (hash) of the stretch of text it stands for.
2. The suffixes are sorted by anchor and name in Spark's external sort.  A
   stretch named like an earlier one is a repeat as a whole, and an anchor with
   one suffix only settles all strings it stands for.
3. Where an anchor has several different stretches, their common parts are
   found by the same step once more, on the single strings.

Texts are compared through 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.rows import identified
from weft.llm.storage import stored
from weft.llm.textops import mix, prefix_hash, slices, span_hash, text_bytes, window_minima

LENGTH = 100
GRAM = 37
BLOCK_BYTES = 12 << 20
HASHED_BYTES = 1 << 18  # of text at once; every byte takes over 100 bytes of memory while it is hashed
_SUFFIX = "name bigint, stretch bigint, doc bigint, place bigint, n int, again boolean"
_SPAN = "name bigint, doc bigint, place bigint, n int, whole boolean"
_STRINGS = "name bigint, doc bigint, place bigint, hashes binary"
_OFFSET = 31  # bits of a place for the byte in its text, which is under 2 GB; the tag is above them


def _names(prefix: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor name, stretch name, first and last string of every sampled suffix."""
    at = np.arange(max(len(prefix) - GRAM, 0))
    gram = span_hash(prefix, at, at + GRAM)
    anchor, first, last = window_minima(gram, bounds, LENGTH - GRAM + 1, LENGTH)
    return gram[anchor], span_hash(prefix, first, last + LENGTH), first, last


def _suffixes(name: np.ndarray, stretch: np.ndarray, doc: np.ndarray, place: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort.  Of equal stretches in hand only the earliest needs
    sorting; the others repeat it and go to any task, marked ``again``, so a
    stretch that very many documents share stays a few rows."""
    order = np.lexsort((place, doc, stretch, name))
    a, b = order[:-1], order[1:]
    again = np.zeros(len(name), bool)
    again[b] = (name[a] == name[b]) & (stretch[a] == stretch[b])
    own = np.zeros(len(name), bool)
    own[b] = (doc[a] == doc[b]) & (place[a] == place[b])
    keep = ~(again & own)
    name = np.where(again, mix(place.astype(np.uint64) ^ doc.astype(np.uint64)), name)
    return pa.record_batch([pa.array(x[keep]) for x in (
        name.view(np.int64), stretch.view(np.int64), doc, place, n.astype(np.int32), again)],
        names=["name", "stretch", "doc", "place", "n", "again"])


def sampled_suffixes(docs: DataFrame) -> DataFrame:
    """Step 1 for ``doc, tag, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in slices(batches):
            found = []
            for b in slices(iter([whole]), limit=HASHED_BYTES):
                data, bounds = text_bytes(b["text"])
                name, stretch, first, last = _names(prefix_hash(data), bounds)
                row = np.searchsorted(bounds, first, "right") - 1
                tag = b["tag"].to_numpy()[row]
                found.append((name, stretch, b["doc"].to_numpy()[row], (tag << _OFFSET) | (first - bounds[row]), last - first + 1))
            yield _suffixes(*(np.concatenate(c) for c in zip(*found, strict=True)))
    return docs.select("doc", "tag", "text").mapInArrow(run, _SUFFIX)


def settled(suffixes: DataFrame) -> DataFrame:
    """Step 2: ``name, doc, place, n, whole`` of ``n`` strings from a place on,
    which are repeats if ``whole`` and otherwise have to be compared one by one
    with those of the same anchor.
    """
    return suffixes.repartition("name").sortWithinPartitions(*_ORDER).mapInArrow(_settle, _SPAN)


_ORDER = ("name", "stretch", "doc", "place")


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read suffixes in order, remembering one row."""
    first = None  # of the current stretch, and whether it is still to be compared
    for batch in batches:
        name, stretch, doc, place, n, again = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        out = [(name[again], doc[again], place[again], n[again], True)]
        name, stretch, doc, place, n = (x[~again] for x in (name, stretch, doc, place, n))
        if first is not None:
            name, stretch, doc, place, n = (np.concatenate([[f], x]) for f, x in zip(
                first, (name, stretch, doc, place, n), strict=False))
        if len(name):
            new_name = np.append(True, name[1:] != name[:-1])
            new = new_name | np.append(True, stretch[1:] != stretch[:-1])
            at = np.flatnonzero(new)
            begin = at[np.cumsum(new) - 1]
            repeat = ~new & ((doc != doc[begin]) | (place != place[begin]))
            out.append((name[repeat], doc[repeat], place[repeat], n[repeat], True))
            several = ~new_name[at]
            several[:-1] |= ~new_name[at[1:]]
            if first is not None:
                several[0] = not first[5] and len(at) > 1 and not new_name[at[1]]
            several = at[several]
            out.append((name[several], doc[several], place[several], n[several], False))
            told = len(several) > 0 and several[-1] == at[-1] or len(at) == 1 and first is not None and first[5]
            first = (*(x[at[-1]] for x in (name, stretch, doc, place, n)), told)
        whole = np.repeat([o[4] for o in out], [len(o[0]) for o in out])
        columns = [np.concatenate([o[i] for o in out]).astype(np.int32 if i == 3 else np.int64) for i in range(4)]
        yield pa.record_batch([*columns, whole], names=["name", "doc", "place", "n", "whole"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One suffix for each single string."""
    for b in batches:
        for at in range(0, b.num_rows, 2000):
            part = b.slice(at, 2000)
            name = np.frombuffer(b"".join(part["hashes"].to_pylist()), np.int64)
            n = pc.binary_length(part["hashes"]).to_numpy() // 8
            step = np.arange(len(name)) - np.repeat(np.cumsum(n) - n, n)
            yield pa.record_batch([name, name, np.repeat(part["doc"].to_numpy(), n), np.repeat(part["place"].to_numpy(), n) + step,
                                   np.ones(len(name), np.int32), np.zeros(len(name), bool)],
                                  names=["name", "stretch", "doc", "place", "n", "again"])


def _by_document(texts: pa.Table, spans: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Index of every text, with the first place, the number of strings and the
    name of its spans."""
    doc, place, n, name = (spans[c].to_numpy() for c in ("doc", "place", "n", "name"))
    order = np.lexsort((place, doc))
    doc, place, n, name = doc[order], place[order], n[order], name[order]
    for i, (own, tag) in enumerate(zip(texts["doc"].to_pylist(), texts["tag"].to_pylist(), strict=True)):
        a, b = np.searchsorted(doc, own, "left"), np.searchsorted(doc, own, "right")
        a, b = a + np.searchsorted(place[a:b], [tag << _OFFSET, tag << _OFFSET | (1 << _OFFSET) - 1])
        yield i, place[a:b] & ((1 << _OFFSET) - 1), n[a:b], name[a:b]


def without_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte under a ``LENGTH``-byte string that also starts
    earlier: in a document with a smaller ``doc_id``, or before in the same one.

    Returns ``doc_id, n_bytes, removed, kept`` for every row, with the removed
    runs as ``start, end`` byte offsets and the other bytes joined.  A null
    text is empty.  A null id comes before all others; rows that share an id
    are ordered by a digest of their text, and equal rows are one document.
    ``block_bytes`` is the text that one task holds at a time, on average.
    """
    docs = identified(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    docs = docs.withColumn("tag", F.when(F.col("tag") < 1 << 63 - _OFFSET, F.col("tag")).otherwise(
        F.raise_error(F.lit("too many texts share their ids"))))
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64("doc", "tag"), F.lit(blocks)).cast("int").alias("block")
    texts = docs.select("*", block).repartition(int(blocks), "block")
    spans = stored(settled(sampled_suffixes(docs)), "repeats")

    def single(texts: pa.Table, spans: pa.Table) -> pa.Table:
        out = []
        for i, first, n, name in _by_document(texts, spans):
            if len(first):
                prefix = prefix_hash(np.frombuffer(texts["text"][i].as_py().encode(), np.uint8))
                doc, tag = texts["doc"][i].as_py(), texts["tag"][i].as_py()
                for a, k, own in zip(first.tolist(), n.tolist(), name.tolist(), strict=True):
                    start = np.arange(a, a + k)
                    out.append((own, doc, tag << _OFFSET | a, span_hash(prefix, start, start + LENGTH).tobytes()))
        return pa.Table.from_arrays([pa.array([o[c] for o in out], pa.binary() if c == 3 else pa.int64()) for c in range(4)],
                                    ["name", "doc", "place", "hashes"])

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        n_bytes, removed, kept = [], [], []
        for i, first, n, _ in _by_document(texts, spans):
            data = np.frombuffer(texts["text"][i].as_py().encode(), np.uint8)
            cover = np.zeros(len(data) + 1, np.int32)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + n + LENGTH - 1, -1)
            gone = np.cumsum(cover)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            n_bytes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(data[~gone].tobytes())
        return pa.table({"doc_id": texts["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "kept": pa.array(kept, pa.binary())})

    def dealt(df: DataFrame):
        return df.withColumn("tag", F.shiftright("place", _OFFSET)).select("*", block).drop("tag").groupBy("block")

    open_spans = spans.where(~F.col("whole")).drop("whole")
    more = (texts.groupBy("block").cogroup(dealt(open_spans)).applyInArrow(single, _STRINGS)
            .repartition("name").mapInArrow(_strings, _SUFFIX).sortWithinPartitions(*_ORDER).mapInArrow(_settle, _SPAN))
    found = spans.where("whole").drop("whole").unionByName(more.drop("whole"))
    return texts.groupBy("block").cogroup(dealt(found)).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
