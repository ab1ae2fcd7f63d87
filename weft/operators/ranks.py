"""Rank updates over a link table ``(src, dst)`` and a rank table
``(id, rank)``.

Two families live here.  The *one-step updates* (``rank_step_by_mass``,
``rank_step_by_count``) weight a page's own rank and the dangling marker
``0`` in fixed ways; they are kept exactly, because reports are built on
them.  ``pagerank`` is standard power iteration (Page, Brin, Motwani and
Winograd, 1999) that spreads rank along links and shares the rank of pages
without out-links evenly.

Global scalars (the page count, the dangling mass) stay in one-row
DataFrames attached with a cross join, so no per-row work passes through
the Python driver.  The iteration materializes each pass with a reliable
``checkpoint()`` (or a written table), so lineage stays short and a lost
executor recomputes at most one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.session import checkpoint_dir

DANGLING = 0
ALPHA = 0.15
DAMPING = 0.85
# Link rows of one source that stay together before the source is split.
SOURCE_SLICE_ROWS = 1_000_000


def _scalar(value: float | int | None, df: DataFrame, name: str) -> DataFrame:
    return df if value is None else df.sparkSession.range(1).select(F.lit(value).alias(name))


def page_count(ranks: DataFrame) -> DataFrame:
    """Number of non-zero ids in ``ranks``: one row ``n_pages``."""
    return ranks.where(F.col("id") != DANGLING).agg(F.count(F.lit(1)).cast("double").alias("n_pages"))


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each link whose source has a rank, with that rank and whether the link
    marks a dangling page: ``id, rank, dangling`` (a bag)."""
    return (links.join(ranks, links["src"] == ranks["id"])
            .select(links["src"].alias("id"), ranks["rank"],
                    (links["dst"] == DANGLING).alias("dangling")))


def dangling_stats(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Links to the marker and the rank their sources hold: ``n_dangling,
    mass``.  Marker rows are counted per source before the join, so the join
    sees one row per dangling page rather than one per link."""
    per_src = (links.where(F.col("dst") == DANGLING)
               .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("c")))
    j = per_src.join(ranks, "id", "left")
    return j.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_dangling"),
                 F.coalesce(F.sum(F.col("c") * F.coalesce("rank", F.lit(0.0))), F.lit(0.0))
                 .cast("double").alias("mass"))


def page_state(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every link source or ranked id with its sorted link targets (``[]`` if
    none, marker and duplicates kept) and rank (``0.0`` if absent)."""
    lists = links.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("links"))
    return (lists.join(ranks.select("id", "rank"), "id", "full")
            .select("id", F.coalesce("links", F.array().cast("array<bigint>")).alias("links"),
                    F.coalesce("rank", F.lit(0.0)).alias("rank")))


def rank_step_by_mass(links: DataFrame, ranks: DataFrame, n_pages: float | None = None,
                      alpha: float = ALPHA) -> DataFrame:
    """``(1 - alpha)/N + alpha * (m(p) * r(p) + M/N)`` for pages with a rank
    and ``m(p) > 0`` non-marker link rows; ``M`` is the dangling mass."""
    m = (links.where(F.col("dst") != DANGLING)
         .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("m")))
    scal = dangling_stats(links, ranks).select("mass").crossJoin(
        _scalar(n_pages, page_count(ranks), "n_pages"))
    n = F.col("n_pages")
    return (m.join(ranks, "id").crossJoin(F.broadcast(scal))
            .select("id", (F.lit(1 - alpha) / n
                           + F.lit(alpha) * (F.col("m") * F.col("rank") + F.col("mass") / n)).alias("rank")))


def rank_step_by_count(links: DataFrame, ranks: DataFrame, n_pages: float | None = None,
                       alpha: float = ALPHA) -> DataFrame:
    """``(1 - alpha)/N + alpha * (C/N + r(p))`` for every link source and
    ranked id (the marker page included); ``C`` counts marker rows and a
    missing rank is ``0.0``."""
    ids = links.select(F.col("src").alias("id")).distinct()
    state = ids.join(ranks.select("id", "rank"), "id", "full")
    scal = dangling_stats(links, ranks).select("n_dangling").crossJoin(
        _scalar(n_pages, page_count(ranks), "n_pages"))
    n = F.col("n_pages")
    r = F.coalesce("rank", F.lit(0.0))
    return (state.crossJoin(F.broadcast(scal))
            .select("id", (F.lit(1 - alpha) / n + F.lit(alpha) * (F.col("n_dangling") / n + r)).alias("rank")))


def rank_head(ranks: DataFrame, n: int = 10000) -> DataFrame:
    """The ``n`` rows with the smallest ids (a per-partition top-n and merge)."""
    return ranks.orderBy("id").limit(n)


def uniform_ranks(links: DataFrame, marker: int | None = DANGLING) -> DataFrame:
    """``1/N`` for every distinct link endpoint other than ``marker``, plus the
    row ``(marker, 0.0)``."""
    pages = links.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())
    if marker is not None:
        pages = pages.where(F.col("id") != marker)
    pages = pages.distinct()
    n = pages.agg(F.count(F.lit(1)).cast("double").alias("n"))
    out = pages.crossJoin(F.broadcast(n)).select("id", (F.lit(1.0) / F.col("n")).alias("rank"))
    if marker is not None:
        out = out.unionByName(links.sparkSession.range(1).select(
            F.lit(marker).cast("bigint").alias("id"), F.lit(0.0).alias("rank")))
    return out


# ---------------------------------------------------------------------------
# PageRank


class RankGraph:
    """Links and pages prepared once for the passes of ``pagerank``.

    ``links`` holds ``(src, dst, w)``: distinct pairs with their row count,
    partitioned and sorted by ``src`` and kept in memory/disk across passes.
    ``pages`` holds ``(id, out)``: every page with its out-link count.  ``n`` is the
    number of pages.  If a source has more than ``slice_rows`` link rows,
    ``links`` also has the column ``slice``, by which sources are cut up.
    """

    def __init__(self, links: DataFrame, pages: DataFrame, n: int, slice_rows: int | None):
        self.links = links
        self.pages = pages
        self.n = n
        self.slice_rows = slice_rows

    def incoming(self, shares: DataFrame) -> DataFrame:
        """``id, s``: the sum of ``shares (src, share)`` over the links to each page.

        Only the shares move to the links, one row for each page and one for
        each slice of a page that is cut up.  Sums are combined before their
        shuffle.
        """
        keys = ["src"]
        if self.slice_rows:
            n = F.ceil(F.col("out") / F.lit(self.slice_rows)).cast("int")
            whole = shares.where(F.col("out") <= self.slice_rows).select("src", F.lit(0).alias("slice"), "share")
            cut = shares.where(F.col("out") > self.slice_rows).select(
                "src", F.explode(F.sequence(F.lit(0), n - 1)).alias("slice"), "share")
            shares, keys = whole.unionByName(cut), ["src", "slice"]
        return (self.links.join(shares.select(*keys, "share"), keys)
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("w") * F.col("share")).alias("s")))

    def release(self) -> None:
        self.links.unpersist()
        self.pages.unpersist()


def prepare_graph(links: DataFrame, extra_pages: DataFrame | None = None,
                  sink_id: int | None = None, partitions: int | None = None,
                  slice_rows: int = SOURCE_SLICE_ROWS) -> RankGraph:
    """Build a :class:`RankGraph` from raw link rows.

    Pages are all link endpoints plus ``extra_pages.id``, except ``sink_id``;
    links to ``sink_id`` (and null targets) are removed, and duplicate links
    each count.  A source with more than ``slice_rows`` link rows is cut into
    slices by target, so no partition holds all of it.  The links are shuffled
    once, into ``partitions`` partitions (default: the session's shuffle
    partitions); duplicates are counted where they then lie.
    """
    spark = links.sparkSession
    l = links.select("src", "dst").where(F.col("dst").isNotNull())
    if sink_id is not None:
        l = l.where((F.col("dst") != sink_id) & (F.col("src") != sink_id))
    # Every endpoint with 1 for each of its out-links: one shuffle finds the
    # pages and counts their links, combined before it.
    real = F.lit(True) if sink_id is None else F.col("dst") != sink_id
    ends = links.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), (F.col("dst").isNotNull() & real).cast("int").alias("out")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("out")))))
    if extra_pages is not None:
        ends = ends.unionByName(extra_pages.select("id", F.lit(0).alias("out")))
    ends = ends.where(F.col("id").isNotNull() if sink_id is None else F.col("id") != sink_id)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = ends.groupBy("id").agg(F.sum(F.coalesce("out", F.lit(0))).cast("double").alias("out")).persist(StorageLevel.MEMORY_AND_DISK)
    n, most = pages.agg(F.count(F.lit(1)), F.max("out")).first()
    keys = ["src"]
    if most is not None and most > slice_rows:
        large = pages.where(F.col("out") > slice_rows).select(F.col("id").alias("src"), "out")
        slices = F.coalesce(F.ceil(F.col("out") / F.lit(slice_rows)), F.lit(1))
        l = l.join(large, "src", "left").select("src", F.pmod(F.xxhash64("dst"), slices).cast("int").alias("slice"), "dst")
        keys = ["src", "slice"]
    weighted = (l.repartition(nparts, *keys).groupBy(*keys, "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
                .sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK))
    return RankGraph(weighted, pages, n, slice_rows if len(keys) > 1 else None)


def start_ranks(graph: RankGraph, ranks: DataFrame | None = None) -> DataFrame:
    """``(id, out, rank, prev)``: ``1/N`` per page, or the stored ``ranks`` (``0.0``
    for pages without a row; rows for ids that are not pages are ignored).
    ``prev`` is the rank before the last pass (null at the start)."""
    if ranks is None:
        state = graph.pages.withColumn("rank", F.lit(1.0 / max(graph.n, 1)))
    else:
        state = (graph.pages.join(ranks.select("id", "rank"), "id", "left")
                 .select("id", "out", F.coalesce("rank", F.lit(0.0)).alias("rank")))
    return state.withColumn("prev", F.lit(None).cast("double"))


def pass_stats(state: DataFrame) -> tuple[float, float]:
    """``(D, change)`` of a materialized state in one small aggregation: the
    rank held by pages without out-links, and the L1 change of the pass
    that produced it."""
    row = state.agg(
        F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0)).alias("d"),
        F.coalesce(F.sum(F.abs(F.col("rank") - F.col("prev"))), F.lit(0.0)).alias("change")).first()
    return float(row["d"]), float(row["change"])


def pagerank_pass(graph: RankGraph, state: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One pass: ``r'(p) = (1-d)/N + d * (sum r(q) w(q,p) / out(q) + D/N)``
    where ``D`` is the rank held by pages without out-links, a one-row
    aggregate attached by a broadcast cross join."""
    n = float(max(graph.n, 1))
    shares = state.where("out > 0").select(F.col("id").alias("src"), "out", (F.col("rank") / F.col("out")).alias("share"))
    dangling = state.where("out = 0").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dmass"))
    rank = (F.lit((1 - damping) / n)
            + F.lit(damping) * (F.coalesce("s", F.lit(0.0)) + F.col("dmass") / F.lit(n)))
    return (state.select("id", "out", F.col("rank").alias("prev")).join(graph.incoming(shares), "id", "left")
            .crossJoin(F.broadcast(dangling)).select("id", "out", rank.alias("rank"), "prev"))


def iterate(graph: RankGraph, state: DataFrame, damping: float = DAMPING,
            iterations: int | None = 10, tol: float | None = None,
            max_iterations: int = 1000, check_every: int = 4,
            materialize: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """Run passes from ``state``.

    With ``tol`` unset, exactly ``iterations`` passes run.  With ``tol`` set,
    passes run until the L1 change of a pass is at most ``tol``, checked
    every ``check_every`` passes, and never more than ``max_iterations`` (see
    :func:`passes_needed`).  ``materialize(df, k)``
    cuts the lineage of pass ``k``; by default it is a reliable checkpoint
    in the session's checkpoint folder, so each pass is one job.
    """
    if materialize is None:
        checkpoint_dir(state.sparkSession)

        def materialize(df: DataFrame, _k: int) -> DataFrame:
            return df.checkpoint(eager=True)
    k = 0
    while k < (max_iterations if tol is not None else iterations or 0):
        state = materialize(pagerank_pass(graph, state, damping), k + 1)
        k += 1
        if tol is not None and k % check_every == 0:
            _, change = pass_stats(state)
            if change <= tol:
                break
    return state


def pagerank(links: DataFrame, ranks: DataFrame | None = None, damping: float = DAMPING,
             iterations: int = 10, sink_id: int | None = None,
             extra_pages: DataFrame | None = None, use_stored_ranks: bool = False,
             partitions: int | None = None) -> DataFrame:
    """PageRank after ``iterations`` passes: ``id, rank``.

    Pages are all link endpoints and the ids of ``extra_pages`` (defaults to
    ``ranks``), except ``sink_id``.  The start is ``1/N`` per page, or the
    stored ranks when ``use_stored_ranks`` is set.  ``partitions`` sets how many
    parts the links are kept in; choose it so that one fits a task's memory.
    """
    extra = extra_pages if extra_pages is not None else ranks
    graph = prepare_graph(links, extra, sink_id, partitions)
    state = start_ranks(graph, ranks if use_stored_ranks else None)
    result = iterate(graph, state, damping, iterations)
    graph.release()
    return result.select("id", "rank")


def converged_error(n: int, rel: float = 1e-6, damping: float = DAMPING) -> float:
    """L1 error that keeps every rank within ``rel`` of the fixed point: every
    rank is at least ``(1 - d)/N``."""
    return rel * (1 - damping) / max(n, 1)


def passes_needed(error: float, damping: float = DAMPING) -> int:
    """Passes after which the L1 error is at most ``error`` on any graph.  Two
    rank vectors differ by at most 2, and each pass shrinks that by ``d``."""
    return max(1, math.ceil(math.log(error / 2) / math.log(damping)))


def pagerank_until(links: DataFrame, extra_pages: DataFrame | None, sink_id: int | None,
                   max_error: Callable[[int], float], damping: float = DAMPING,
                   partitions: int | None = None) -> DataFrame:
    """PageRank from a uniform start, within an L1 error of ``max_error(N)`` of
    the fixed point.

    The passes stop early once the change of one shows that the error is small
    enough: what remains is at most ``change * d / (1 - d)``.  On very large
    graphs rounding can hide that, and :func:`passes_needed` ends them.
    """
    graph = prepare_graph(links, extra_pages, sink_id, partitions)
    error = max_error(graph.n)
    result = iterate(graph, start_ranks(graph), damping, None, error * (1 - damping) / damping,
                     passes_needed(error, damping))
    graph.release()
    return result.select("id", "rank")


def pagerank_by_pushing(links: DataFrame, extra_pages: DataFrame | None = None, sink_id: int | None = None,
                        rel: float = 0.05, damping: float = DAMPING, partitions: int | None = None,
                        check_every: int = 4) -> DataFrame:
    """PageRank with every rank within about ``rel`` of its exact value, by
    moving only what still changes: ``id, rank``.

    Every page has an estimate and a residual that has not been passed on yet.
    In each round the pages whose residual is above ``rel * (1 - d)`` of their
    estimate add it to the estimate and send it along their links; the others
    wait until enough has gathered.  What is still to come to a page is at most
    that share of its rank for every link on the way its rank came, and that way
    is ``1 / (1 - d)`` links long on average, which makes it ``rel``.  A fixed
    share lets the rounds end after about as many on large graphs as on small
    ones.  The rank of pages without links would
    be shared evenly, which only scales all ranks, so it is left out and the
    estimates are scaled to sum to 1 at the end.
    """
    graph = prepare_graph(links, extra_pages, sink_id, partitions)
    checkpoint_dir(links.sparkSession)
    state = graph.pages.select("id", "out", F.lit(0.0).alias("rank"), F.lit(1.0 / max(graph.n, 1)).alias("waiting"))
    moves = F.col("waiting") > F.col("rank") * F.lit(rel * (1 - damping))
    t = 0
    while True:
        if t % check_every == 0 and state.where(moves).isEmpty():
            break
        shares = state.where(moves & (F.col("out") > 0)).select(
            F.col("id").alias("src"), "out", (F.col("waiting") * damping / F.col("out")).alias("share"))
        kept = state.select("id", "out", (F.col("rank") + F.when(moves, F.col("waiting")).otherwise(0.0)).alias("rank"),
                            F.when(moves, 0.0).otherwise(F.col("waiting")).alias("waiting"))
        state = (kept.join(graph.incoming(shares), "id", "left")
                 .select("id", "out", "rank", (F.col("waiting") + F.coalesce("s", F.lit(0.0))).alias("waiting"))
                 .checkpoint(eager=True))
        t += 1
    graph.release()
    estimate = F.col("rank") + F.col("waiting")
    return state.crossJoin(F.broadcast(state.agg(F.sum(estimate).alias("all")))).select("id", (estimate / F.col("all")).alias("rank"))


def top_ranked(ranks: DataFrame, k: int = 100, rel: float = 1e-9) -> DataFrame:
    """The ``k`` highest ranks: ``position, id, rank``.  Ranks within ``rel`` of
    their neighbour in the order are equal, and the smaller id goes first.

    Any number of pages may tie at the last place, so the ``k`` smallest ids
    among those are found apart; at most ``2 k`` rows reach the final ordering.
    """
    last = ranks.orderBy(F.col("rank").desc()).limit(k).agg(F.min("rank").alias("last"))
    near = ranks.crossJoin(F.broadcast(last)).where(F.col("rank") >= F.col("last") * (1 - rel))
    ties = F.col("rank") <= F.col("last") * (1 + rel)
    few = near.where(~ties).unionByName(near.where(ties).orderBy("id").limit(k))
    order = Window.orderBy(F.col("rank").desc())
    new_group = F.coalesce(F.lag("rank").over(order) > F.col("rank") * (1 + rel), F.lit(True))
    grouped = few.withColumn("new", new_group.cast("int")).withColumn(
        "tie", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.withColumn("position", F.row_number().over(Window.orderBy("tie", "id")))
            .where(F.col("position") <= k).select("position", "id", "rank"))


# ---------------------------------------------------------------------------
# Restartable PageRank

_LOG_SCHEMA = T.StructType([T.StructField("pass", T.IntegerType()), T.StructField("path", T.StringType())])


def finished_passes(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """The ``(pass, path)`` entries committed to the pass log, in order."""
    log = f"{state_dir}/log"
    try:
        rows = spark.read.schema(_LOG_SCHEMA).json(log).collect()
    except Exception as exc:  # no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted((r["pass"], r["path"]) for r in rows)


def pagerank_resumable(links: DataFrame, ranks: DataFrame | None, state_dir: str,
                       iterations: int = 10, damping: float = DAMPING,
                       sink_id: int | None = DANGLING, use_stored_ranks: bool = True,
                       stop_after: int | None = None) -> DataFrame | None:
    """PageRank whose every finished pass is stored, so a restart continues.

    Pass ``k`` is written to a fresh folder under ``state_dir/passes``; only
    after that write commits is ``(k, folder)`` appended to ``state_dir/log``.
    A restart reads the log, loads the last finished pass and continues
    after it, so no pass is applied twice or skipped; folders of a pass that
    did not finish are never read.  ``stop_after`` ends the run after that
    many passes in this call (returning ``None``), as a stop would.
    """
    import uuid

    spark = links.sparkSession
    run = uuid.uuid4().hex[:8]
    graph = prepare_graph(links, ranks, sink_id)
    done = finished_passes(spark, state_dir)
    if done:
        last, path = done[-1]
        state = spark.read.parquet(path)
    else:
        last = 0
        state = start_ranks(graph, ranks if use_stored_ranks else None)
    ran = 0
    for k in range(last + 1, iterations + 1):
        if stop_after is not None and ran >= stop_after:
            graph.release()
            return None
        path = f"{state_dir}/passes/{k:04d}-{run}"
        pagerank_pass(graph, state, damping).write.parquet(path)
        spark.createDataFrame([(k, path)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{state_dir}/log")
        state = spark.read.parquet(path)
        ran += 1
    graph.release()
    return state.select("id", "rank")
