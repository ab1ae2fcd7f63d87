"""Searches along the links of a graph: connected groups, shortest paths from
many starts, and the strongly connected core.

All run in passes over stored tables, each pass one or two Spark jobs.  Pages
with very many links are hot keys of the joins only on the side that holds
the links; the other side has one row for each page, so adaptive execution
splits such a key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.graph import mutual_follows
from weft.operators.scratch import Scratch


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and order-free checksum of a table of distinct rows."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def components(pairs: DataFrame) -> DataFrame:
    """``id, component`` for every id of the undirected ``pairs (a, b)``, where
    ``component`` is the smallest id that a chain of pairs leads to.  Pairs of
    equal ids, repeated pairs and pairs with a null change nothing.

    Every pass links the larger neighbours of each id to the smallest one, and
    then the smaller neighbours (alternating large and small stars), until
    only stars around the smallest ids are left.  No pass makes more pairs
    than the last one, and their number grows with the logarithm of the
    longest chain.  Smallest neighbours are found by partial aggregation, so
    an id with millions of neighbours is spread over all tasks.
    """
    scratch = Scratch(pairs.sparkSession, "components")
    stars = scratch.keep(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _fingerprint(stars)
    while True:
        both = _both_ways(stars)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = scratch.keep(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))))
        new = scratch.keep(small.where("a <> b").distinct())
        scratch.drop(stars, large)
        stars, now = new, _fingerprint(new)
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


# ---------------------------------------------------------------- shortest paths

# Tables of newly reached ids that may lie side by side before they are merged.
MERGE_AFTER = 24


def _forwarded(scratch: Scratch, links: DataFrame, starts: DataFrame) -> DataFrame:
    """``id, to, steps`` for ids that only one other id links to: the nearest
    id before them that several ids link to, or none, or that is a start.

    The distance covered doubles in every pass, so a chain of a million ids
    takes twenty passes.  Ids on a closed ring that nothing else links to are
    never resolved and are left pointing into it.
    """
    single = (links.join(starts, F.col("dst") == F.col("id"), "left_anti").groupBy(F.col("dst").alias("id"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("to")).where("n = 1")
              .select("id", "to", F.lit(1).cast("bigint").alias("steps")))
    ahead, open_before = scratch.keep(single), None
    while True:
        onward = ahead.select(F.col("id").alias("to"), F.col("to").alias("to2"), F.col("steps").alias("more"))
        joined = ahead.join(onward, "to", "left")
        n_open = joined.where("to2 IS NOT NULL").count()
        if not n_open or n_open == open_before:
            return ahead
        further = scratch.keep(joined.select("id", F.coalesce("to2", "to").alias("to"),
                                             (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")))
        scratch.drop(ahead)
        ahead, open_before = further, n_open


def steps_from(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``id, steps``: the fewest links of ``links (src, dst)`` that lead to each
    id from any of ``starts (id)``; ids that no path reaches are missing.

    The links must be distinct.  Ids with a single link to them lie on the
    only way to what follows, so chains of them are first shortened to one
    weighted link.  Then each pass follows the links of the ids whose distance
    the last pass found or lowered, and only those: they are broadcast or
    shuffled to the links by their measured size.
    """
    scratch = Scratch(links.sparkSession, "steps")
    starts = scratch.keep(starts.select("id").where("id IS NOT NULL").distinct())
    chains = _forwarded(scratch, links, starts)
    on_chain = chains.select(F.col("id").alias("src"), "to", "steps")
    junction_links = (links.join(chains, F.col("dst") == F.col("id"), "left_anti")
                      .join(starts, F.col("dst") == F.col("id"), "left_anti").join(on_chain, "src", "left")
                      .groupBy(F.coalesce("to", "src").alias("src"), "dst")
                      .agg((F.min(F.coalesce("steps", F.lit(0))) + 1).alias("length")))
    short = scratch.keep(junction_links.where("src <> dst"))
    newest = scratch.keep(starts.select("id", F.lit(0).cast("bigint").alias("steps")))
    known = [newest]
    while True:
        reached = scratch.keep(short.join(newest, F.col("src") == F.col("id"))
                               .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("steps") + F.col("length")).alias("steps")))
        seen = scratch.together(known).join(reached.select("id"), "id", "left_semi").groupBy("id").agg(F.min("steps").alias("best"))
        newest = scratch.keep(reached.join(seen, "id", "left").where("best IS NULL OR steps < best").select("id", "steps"))
        scratch.drop(reached)
        if newest.isEmpty():
            break
        known.append(newest)
        if len(known) > MERGE_AFTER:
            merged = scratch.keep(scratch.together(known[:-1]).groupBy("id").agg(F.min("steps").alias("steps")))
            scratch.drop(*known[:-1])
            known = [merged, newest]
    found = scratch.keep(scratch.together(known).groupBy("id").agg(F.min("steps").alias("steps")))
    along = chains.join(found.select(F.col("id").alias("to"), F.col("steps").alias("before")), "to")
    return found.unionByName(along.select("id", (F.col("before") + F.col("steps")).alias("steps")))


# ---------------------------------------------------------------- the core

def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _within_parts(links: DataFrame, parts: DataFrame) -> DataFrame:
    """Links whose two ends lie in the same part: ``src, dst, part, side``."""
    ends = [parts.select(F.col("id").alias(end), F.struct("part", "side").alias(f"{end}_in")) for end in ("src", "dst")]
    return links.join(ends[0], "src").join(ends[1], "dst").where("src_in = dst_in").select("src", "dst", "src_in.*")


def largest_core(links: DataFrame, pages: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame | None]:
    """The largest set of ``pages (id)`` that all reach one another over the
    distinct ``links (src, dst)``; among equally large ones the set with the
    smallest id.  Also the search that found it over the whole graph, as
    ``id, forward, backward``, or None if it was found in a part of it.

    In every part, the search starts from the page with most links in and out
    and goes both ways; what both reach is one such set, and every other one
    lies wholly in what only one way reaches, or neither.  These become the
    next parts, all searched at the same time, until none is large enough to
    hold a larger set than the best one.  Pages without a link into or out of
    them within their part are sets of one and leave at once.
    """
    size, lowest, core, whole = 1, None, None, None
    parts = pages.select("id", F.lit(0).cast("bigint").alias("part"), F.lit(0).alias("side"))
    first = True
    while True:
        inner = scratch.keep(_within_parts(links, parts))
        ends = inner.select("part", "side", F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
            F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("in")))))
        live = scratch.keep(ends.groupBy("id", "part", "side").agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
                            .where("out > 0 AND `in` > 0"))
        large = live.groupBy("part", "side").agg(
            F.count(F.lit(1)).alias("n"), F.min("id").alias("low"),
            F.max_by("id", F.struct(F.col("out").cast("double") * F.col("in"), -F.col("id"))).alias("start"))
        large = large.where(F.col("n") > size if lowest is None else (F.col("n") > size) | ((F.col("n") == size) & (F.col("low") < lowest)))
        starts = scratch.keep(large.select("part", "side", "start"))
        if starts.isEmpty():
            break
        among = scratch.keep(inner.join(starts, ["part", "side"], "left_semi").select("src", "dst"))
        roots = starts.select(F.col("start").alias("id"))
        ahead = steps_from(among, roots).select("id", F.lit(True).alias("forward"))
        behind = steps_from(_turned(among), roots).select("id", F.lit(True).alias("backward"))
        sides = scratch.keep(live.join(starts, ["part", "side"]).join(ahead, "id", "left").join(behind, "id", "left")
                             .select("id", F.col("start"), F.coalesce("forward", F.lit(False)).alias("forward"),
                                     F.coalesce("backward", F.lit(False)).alias("backward")))
        sets = sides.where("forward AND backward").groupBy("start").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"))
        best = sets.orderBy(F.col("n").desc(), "low").first()
        if best["n"] > 1 and (lowest is None or (-best["n"], best["low"]) < (-size, lowest)):
            size, lowest = best["n"], best["low"]
            core = sides.where((F.col("start") == best["start"]) & F.col("forward") & F.col("backward")).select("id")
            whole = ahead.join(behind, "id", "full") if first else None
        parts = sides.where("NOT (forward AND backward)").select(
            "id", F.col("start").alias("part"), (F.col("forward").cast("int") - F.col("backward").cast("int")).alias("side"))
        first = False
    return (pages.agg(F.min("id").alias("id")).where("id IS NOT NULL") if core is None else core), whole


def link_regions(links: DataFrame, marker: int | None = 0) -> DataFrame:
    """``id, region`` for every page of ``links (src, dst)`` other than ``marker``:
    ``core`` for the largest set of pages that all reach one another, ``out`` for
    others that it reaches, ``in`` for others that reach it, else ``other``."""
    scratch = Scratch(links.sparkSession, "regions")
    page = F.col("id").isNotNull() if marker is None else F.col("id").isNotNull() & (F.col("id") != marker)
    pages = scratch.keep(links.select(F.explode(F.array("src", "dst")).alias("id")).where(page).distinct())
    links = scratch.keep(page_links(links, marker))
    core, whole = largest_core(links, pages, scratch)
    if whole is None:
        core = scratch.keep(core)
        whole = (steps_from(links, core).select("id", F.lit(True).alias("forward"))
                 .join(steps_from(_turned(links), core).select("id", F.lit(True).alias("backward")), "id", "full"))
    region: Column = (F.when(F.col("forward") & F.col("backward"), "core").when(F.col("forward"), "out")
                      .when(F.col("backward"), "in").otherwise("other"))
    return pages.join(whole, "id", "left").select("id", region.alias("region"))


def page_links(links: DataFrame, marker: int | None = 0) -> DataFrame:
    """The distinct links between two different pages, without those of ``marker``."""
    between = links.where("src <> dst")
    if marker is not None:
        between = between.where((F.col("src") != marker) & (F.col("dst") != marker))
    return between.select("src", "dst").distinct()


def click_depths(links: DataFrame, starts: DataFrame, marker: int | None = 0) -> DataFrame:
    """``id, depth`` for every page of ``links`` other than ``marker``: the fewest
    clicks from a page of ``starts (id)``, null where no path leads."""
    pages = links.select(F.explode(F.array("src", "dst")).alias("id")).where("id IS NOT NULL").distinct()
    if marker is not None:
        pages = pages.where(F.col("id") != marker)
    links = Scratch(links.sparkSession, "clicks").keep(page_links(links, marker))
    return pages.join(steps_from(links, starts), "id", "left").select("id", F.col("steps").cast("int").alias("depth"))


def friend_circles(follows: DataFrame) -> DataFrame:
    """``id, circle, members`` for every account with a friend: accounts that
    follow each other are friends, and a circle is joined by chains of them.
    ``circle`` is its smallest id."""
    of = components(mutual_follows(follows)).withColumnRenamed("component", "circle")
    of = Scratch(follows.sparkSession, "circles").keep(of)
    return of.join(of.groupBy("circle").agg(F.count(F.lit(1)).alias("members")), "circle").select("id", "circle", "members")
