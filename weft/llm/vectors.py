"""Near-duplicate embeddings by lattice hashing.

Two vectors are linked when their cosine is at least 0.9.  Several random
projections bring the vectors to eight dimensions, where each is decoded to
the nearest point of the E8 lattice, the densest packing of that dimension.
Vectors are listed in the cells of their nearest lattice points, so two close
ones share a cell although a boundary runs between them.  Within a cell the
cosines are checked exactly, and enough links are kept to join what belongs
together.

The number of links of each vector is then counted within the groups found, so
a pair that no cell brought together still counts if its group is known.
Equal vectors are one throughout, with the number of its copies, and the links
of a group are never listed: hot cells and large groups are cut into slices,
and every two slices meet in a task that returns one row for each vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import stored
from weft.operators.search import components

# A pair at the least cosine shares no cell of any table with probability 0.004.
TABLES, CELLS, WIDTH = 4, 4, 0.2 * 8 ** 0.5
SLICE_ROWS = 2048


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice."""
    whole = [[(i == a) * s + (i == b) * t for i in range(8)] for a, b in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(whole + halves, dtype=float)


SHORTEST = _shortest()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole points with an even sum: where the sum is odd, the
    coordinate farthest from its whole number goes to the next one."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(1)
    rows = np.flatnonzero(near.sum(1) % 2)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray, many: int = 1) -> np.ndarray:
    """The lattice points nearest to each row of ``x``: the nearest one and
    those of its neighbours that are next, ``many`` in all."""
    a, b = _even(x), _even(x - 0.5) + 0.5
    point = np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)
    closer = np.argsort(-(x - point) @ SHORTEST.T, axis=1, kind="stable")[:, :many - 1]
    return np.concatenate([point[:, None], point[:, None] + SHORTEST[closer]], axis=1)


def cells(x: np.ndarray, tables: int = TABLES, many: int = CELLS) -> np.ndarray:
    """Cell numbers of unit vectors, ``tables * many`` for each row."""
    d = x.shape[1]
    rng = np.random.default_rng(d)
    weights = rng.integers(1, 1 << 62, size=(8,), dtype=np.int64) | 1
    out = []
    for table in range(tables):
        axes = np.linalg.qr(rng.standard_normal((max(d, 8), 8)))[0][:d] if d >= 8 else np.linalg.qr(rng.standard_normal((8, 8)))[0][:d]
        points = nearest_points(x @ axes * max(d / 8, 1) ** 0.5 / WIDTH, many)
        with np.errstate(over="ignore"):
            out.append((np.rint(points * 2).astype(np.int64) * weights).sum(2) * 1_000_003 + (table * 65_537 + d))
    return np.concatenate(out, axis=1)


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique().to_pylist():
            part = batch.filter(pc.equal(lengths, length))
            found = cells(_units(part["vector"]))
            rows = np.repeat(np.arange(len(found)), found.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), part["node"].take(pa.array(rows))], names=["group", "node"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of rows that arrive in order of ``group, a, b``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        key = np.stack([table[c].to_numpy() for c in ("group", "a", "b")])
        starts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
        bounds = [0, *starts]
        for i, j in zip(bounds, bounds[1:]):
            if j - i > 1:
                yield table.slice(i, j - i)
        rest = table.slice(bounds[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def _chunks(n: int, rows: int = 512) -> list[slice]:
    return [slice(i, i + rows) for i in range(0, n, rows)]


def _close(table: pa.Table, least: float) -> np.ndarray:
    """Which rows of a group are close, for pairs that meet in this task only:
    those of the slices ``a`` and ``b``, or all if these are the same slice.
    Vectors of different lengths never are."""
    vectors, near = table["vector"].combine_chunks(), np.zeros((len(table), len(table)), dtype=bool)
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        x = _units(vectors.take(pa.array(rows)))
        for part in _chunks(len(rows)):
            near[np.ix_(rows[part], rows)] = x[part] @ x.T >= least
    np.fill_diagonal(near, False)
    if table["a"][0].as_py() != table["b"][0].as_py():
        own = table["slice"].to_numpy()
        near &= own[:, None] != own[None, :]
    return near


def _joining(least: float):
    """Links that join what is close in each group: each row with the smallest
    one that close rows lead to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            near, node = _close(table, least), table["node"].to_numpy()
            linked = np.flatnonzero(near.any(1))
            if not len(linked):
                continue
            near, node = near[np.ix_(linked, linked)], node[linked]
            lowest, before = node, None
            while before is None or (lowest != before).any():
                before = lowest
                lowest = np.minimum(before, np.concatenate(
                    [np.where(near[part], before, np.iinfo(np.int64).max).min(1) for part in _chunks(len(node))]))
            moved = lowest < node
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(lowest[moved])], names=["a", "b"])
    return run


def _counting(least: float):
    """How many vectors are close to each one of a group, copies included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            near, copies = _close(table, least), table["copies"].to_numpy().astype(float)
            links = np.concatenate([near[part].astype(float) @ copies for part in _chunks(len(table))])
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(links.astype(np.int64))], names=["node", "links"])
    return run


def _meetings(members: DataFrame, nodes: DataFrame, slice_rows: int) -> DataFrame:
    """``members (group, node)`` with their vectors, dealt so that every two rows of
    a group meet in one task.  A group over ``slice_rows`` is cut into slices, and
    each two of them meet; groups of one row are left out."""
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("slices"),
                                         F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int").alias("slice")
    dealt = members.join(sizes, "group").select("group", "node", own, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    dealt = dealt.select("group", "node", "slice", F.least("slice", "other").alias("a"), F.greatest("slice", "other").alias("b"))
    return dealt.join(nodes, "node").repartition("group", "a", "b").sortWithinPartitions("group", "a", "b")


def near_groups(embeddings: DataFrame, least: float = 0.9, vector: str = "embedding", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``: the
    number of other vectors with a cosine of at least ``least``, the smallest id
    that links lead to, and whether that is the row's own.

    Vectors that are null, empty or zero or hold null or non-finite entries link
    with nothing, and vectors of different lengths do not link.  Equal vectors
    link, also under one id.  A null id is never the smallest one unless its
    group has no other.
    """
    c = F.col(vector)
    sound = F.coalesce((F.size(c) > 0) & F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                       & F.exists(c, lambda v: v != 0), F.lit(False))
    # Zeros of both signs are one, so that equal vectors have equal digests.
    plain = F.transform(c, lambda v: F.when(v == 0, F.abs(v)).otherwise(v))
    rows = embeddings.select("vec_id", F.when(sound, plain).alias("vector"))
    key = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y")))
    rows = rows.withColumn("key", key)
    nodes = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    vectors = nodes.select("node", "vector", "copies")

    members = stored(vectors.select("node", "vector").mapInArrow(_in_cells, "group bigint, node bigint").distinct(), "cells")
    links = _meetings(members, vectors, slice_rows).mapInArrow(_joining(least), "a bigint, b bigint")
    groups = stored(components(links).select(F.col("component").alias("group"), F.col("id").alias("node")), "groups")
    counts = (_meetings(groups, vectors, slice_rows).mapInArrow(_counting(least), "node bigint, links bigint")
              .groupBy("node").agg(F.sum("links").alias("links")))

    known = nodes.select("node", "key", "least_id", "copies").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    lowest = known.groupBy("group").agg(F.min("least_id").alias("component_id"))
    found = known.join(lowest, "group").join(counts, "node", "left").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "key").join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
