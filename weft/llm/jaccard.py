"""Exact groups of texts that share most of their five-word shingles.

Two texts link when the Jaccard similarity of their shingle sets is at least
0.8; groups are the connected components.  Equal sets are one node.

Nodes are first brought together through min-hash bands: texts at the
threshold miss each other in all of them with a probability under 1e-9.
Within each family found so, signature trees do the join.  A tree's leaves
hold token bitmaps, its inner nodes the bitmaps' union and the range of sizes;
two trees are descended together, and a pair of nodes is dropped when even the
best pair of texts below it could not overlap enough.  Pairs that are left are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.components import components
from weft.llm.storage import stored
from weft.llm.textops import mix, shingle_sets, slices

PERCENT = 80
BANDS = 68
BAND_ROWS = 6
BITS = 2048
LEAF = 96
BLOCK = 1500

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)


def bands(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` min-hash keys for each set, which must not be empty."""
    at = np.append(0, np.cumsum([len(s) for s in sets]))[:-1]
    all_ = np.concatenate(sets)
    low, high = all_.astype(np.uint32), (all_ >> np.uint64(32)).astype(np.uint32)
    out = np.empty((BANDS, len(sets)), np.uint64)
    for k in range(BANDS):
        key = np.full(len(sets), k + 1, np.uint64)
        for factor in _FACTORS[k * BAND_ROWS:(k + 1) * BAND_ROWS]:
            key = mix(key ^ np.minimum.reduceat(low * factor + high, at))
        out[k] = key
    return out.T


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit hash for a whole set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


class SignatureTree:
    """Token bitmaps of a list of sets and, above them, of groups of sets."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        sizes = np.array([len(sets[i]) for i in members])
        self.members = members[np.argsort(sizes, kind="stable")]
        self.levels = []
        bits = np.zeros((len(members), BITS), np.float32)
        for row, i in enumerate(self.members):
            bits[row, (sets[i] >> np.uint64(17)) % np.uint64(BITS)] = 1
        self.bits, self.sizes = bits, np.sort(sizes)
        count = bits.sum(axis=1)
        at = np.arange(0, len(members), LEAF)
        level = (np.maximum.reduceat(bits, at, axis=0), np.minimum.reduceat(count, at),
                 np.minimum.reduceat(self.sizes, at), np.maximum.reduceat(self.sizes, at))
        self.levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), 4)
            level = (np.maximum.reduceat(level[0], at, axis=0), np.minimum.reduceat(level[1], at),
                     np.minimum.reduceat(level[2], at), np.maximum.reduceat(level[3], at))
            self.levels.append(level)


def _possible(both: np.ndarray, a: tuple, b: tuple) -> np.ndarray:
    """Whether sets with these bit counts and size ranges, and ``both`` common
    bits at most, can be similar enough.  A bit that the other side lacks
    stands for at least one shingle that it lacks."""
    count_a, small_a, large_a = (x[:, None] for x in a)
    count_b, small_b, large_b = (x[None, :] for x in b)
    share = PERCENT / 100
    spare = 1 - share + 1e-9
    return ((large_a >= share * small_b - 1e-6) & (large_b >= share * small_a - 1e-6)
            & (count_a - both <= spare * large_a) & (count_b - both <= spare * large_b))


def linked(sets: list[np.ndarray], a: SignatureTree, b: SignatureTree, root: list[int]) -> list[tuple[int, int]]:
    """Links between the members of two trees (or of one) that join groups
    which ``root``, a union-find forest over all sets, holds apart."""
    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found, top = [], max(len(a.levels), len(b.levels)) - 1
    stack = [(top, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        at_a, at_b = min(level, len(a.levels) - 1), min(level, len(b.levels) - 1)
        x, y = a.levels[at_a], b.levels[at_b]
        both = np.minimum(x[0][i], y[0][j]).sum()
        if not _possible(np.array([[both]]), tuple(v[i:i + 1] for v in x[1:]), tuple(v[j:j + 1] for v in y[1:]))[0, 0]:
            continue
        if level:
            below_a = range(i * 4, min(i * 4 + 4, len(a.levels[level - 1][0]))) if at_a == level else [i]
            below_b = range(j * 4, min(j * 4 + 4, len(b.levels[level - 1][0]))) if at_b == level else [j]
            stack += [(level - 1, p, q) for p in below_a for q in below_b if a is not b or p <= q]
            continue
        rows, cols = slice(i * LEAF, (i + 1) * LEAF), slice(j * LEAF, (j + 1) * LEAF)
        left, right = a.bits[rows], b.bits[cols]
        both = left @ right.T
        size_a, size_b = a.sizes[rows], b.sizes[cols]
        near = _possible(both, (left.sum(1), size_a, size_a), (right.sum(1), size_b, size_b))
        # most alike first: those pairs join groups, and the others need no comparison then
        p, q = np.nonzero(near)
        order = np.argsort(-both[p, q] / (size_a[p] + size_b[q]), kind="stable")
        for m, n in zip(a.members[rows][p[order]].tolist(), b.members[cols][q[order]].tolist(), strict=True):
            if find(m) != find(n):
                common = len(sets[m]) + len(sets[n]) - len(np.union1d(sets[m], sets[n]))
                if 100 * common >= PERCENT * (len(sets[m]) + len(sets[n]) - common):
                    root[find(m)] = find(n)
                    found.append((m, n))
    return found


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal first ``keys`` columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        columns = [c.to_numpy() for c in b.columns[:keys]]
        new = np.zeros(b.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        cuts = [0, *np.flatnonzero(new).tolist(), b.num_rows]
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for i, j in zip(cuts, cuts[1:], strict=False):
            if i and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(b.slice(i, j - i))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in each family (or in each pair of a large family's blocks)."""
    for group in _groups(batches, 3):
        keys, at = np.unique(group["key"].to_numpy(), return_index=True)
        texts = group["text"].combine_chunks().take(pa.array(at))
        sets = [s for part in slices(iter(pa.Table.from_arrays([texts], ["text"]).to_batches())) for s in shingle_sets(part["text"], True)]
        block, one, two = group["block"].to_numpy()[at], group["one"][0].as_py(), group["two"][0].as_py()
        a = SignatureTree(sets, np.flatnonzero(block == one))
        b = a if one == two else SignatureTree(sets, np.flatnonzero(block == two))
        found = linked(sets, a, b, list(range(len(sets))))
        if found:
            m, n = (keys[list(x)] for x in zip(*found, strict=True))
            yield pa.record_batch([pa.array(m), pa.array(n)], names=["a", "b"])


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        sets = list(shingle_sets(b["text"], True))
        full = [i for i, s in enumerate(sets) if len(s)]
        keys: list[list[int] | None] = [None] * len(sets)
        if full:
            for i, row in zip(full, bands([sets[i] for i in full]).view(np.int64), strict=True):
                keys[i] = row
        yield pa.record_batch([b["doc_id"], b["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                               pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                               pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "text_key", "n_shingles", "key", "bands"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every key of a band, which come in order, to the band's first."""
    band_before, lead = None, None
    for b in batches:
        if not b.num_rows:
            continue
        band, key = b["band"].to_numpy(), b["key"].to_numpy()
        new = np.append(band[0] != band_before if band_before is not None else True, band[1:] != band[:-1])
        at = np.maximum.accumulate(np.where(new, np.arange(len(band)), -1))
        first = np.where(at >= 0, key[at], lead if lead is not None else 0)
        band_before, lead = band[-1], first[-1]
        apart = first != key
        pairs = np.unique(np.stack([key[apart], first[apart]]), axis=1)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The first document of every group, with all its columns.

    Texts without words stay, once for each id and text, like other rows.
    """
    groups = similar_groups(docs).withColumn("group", F.coalesce("group", F.xxhash64("doc_id", "text_key")))
    first = groups.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("f")).select(
        F.col("f.doc_id").alias("id_"), F.col("f.text_key").alias("key_"))
    keyed = docs.select(F.struct(*docs.columns).alias("row_"), F.col("doc_id").alias("own_id_"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("own_key_"))
    return (keyed.join(first, F.col("own_id_").eqNullSafe(F.col("id_")) & (F.col("own_key_") == F.col("key_")), "left_semi")
            .dropDuplicates(["own_id_", "own_key_"]).select("row_.*"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, group`` of every row.

    Words are runs of anything but ASCII white space, without the case of
    A-Z.  A text with fewer than five words has one shingle, all its words; an
    empty or null text has none and is a group by itself.  ``component_id`` is
    the smallest id in the group, ``group`` a number of its own (null without
    words) and ``text_key`` a hash of the text.  Rows that share an id are
    judged by their own texts.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    profiles = stored(docs.mapInArrow(
        _profile, "doc_id bigint, text_key bigint, n_shingles bigint, key bigint, bands array<bigint>"), "profiles")
    nodes = profiles.where("key is not null").select("key", "bands").dropDuplicates(["key"])
    stars = (nodes.select("key", F.explode("bands").alias("band")).repartition("band")
             .sortWithinPartitions("band", "key").mapInArrow(_stars, "a bigint, b bigint"))
    families = components(stars)
    sized = families.join(families.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    # A text meets every block of its family; a family of one block is one meeting.
    dealt = sized.select(
        "node", "component", own.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    source = (profiles.where("key is not null").groupBy("key")
              .agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("doc"), "text_key")).alias("s")).select("key", "s.*"))
    wanted = source.join(sized.select(F.col("node").alias("key")), "key")
    texts = (docs.join(wanted, (F.coalesce(docs["doc_id"], F.lit(-1)) == wanted["doc"]) & (docs["text_key"] == wanted["text_key"]))
             .select("key", "text"))
    meetings = dealt.join(texts, dealt["node"] == texts["key"]).select(
        "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "key", "text")
    links = (meetings.repartition("component", "one", "two").sortWithinPartitions("component", "one", "two")
             .mapInArrow(_join, "a bigint, b bigint"))
    groups = components(links).withColumnRenamed("node", "key")
    labelled = profiles.drop("bands").join(groups, "key", "left").withColumn("group", F.coalesce("component", "key"))
    least = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "group")
