"""Submitted jobs: each reads its inputs from locations given as arguments
and writes to a new output folder (an existing one makes the job fail).

Run one with ``spark-submit weft/plans/jobs.py <job> <inputs...> <output>``
or ``python -m weft.plans.jobs <job> ...``; ``--format`` chooses how inputs
are read (``text`` files, or a ``parquet`` table holding the same columns).
The ``*_query`` wrappers run a job over the stored tables into a fresh
folder under the session's work folder and read the written output back,
so what is returned is what the job wrote.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.operators import degrees, ranks, text, triangles
from weft.plans import searches
from weft.plans.inputs import read_edge_input, read_node_text_ids, read_rank_input
from weft.session import checkpoint_dir, new_work_path
from weft.sinks.text import write_csv, write_delimited, write_formatted
from weft.sources.edges import parse_string_edges
from weft.sources.text import read_line_table, read_lines
from weft.tables import table_path

COUNT_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("degree", T.LongType())])


# ---------------------------------------------------------------- jobs

def word_count_job(spark: SparkSession, input_path: str, output: str, fmt: str = "text") -> DataFrame:
    """Whitespace-token counts written as ``word<TAB>n`` lines."""
    counts = text.word_count(read_line_table(spark, input_path, fmt))
    write_delimited(counts, output, "\t")
    return counts


def word_count_single_space_job(spark: SparkSession, input_path: str, output: str,
                                fmt: str = "text") -> DataFrame:
    """Single-space token counts written as ``(word,n)`` lines."""
    counts = text.word_count_single_space(read_line_table(spark, input_path, fmt))
    write_formatted(counts, output, "(%s,%s)")
    return counts


def follower_count_job(spark: SparkSession, nodes_path: str, edges_path: str, output: str,
                       fmt: str = "text") -> DataFrame:
    """Followers of every listed account from a node list and raw follow
    lines with text ids; lines without exactly two fields are dropped and
    ids are compared as exact text.  Written as ``id<TAB>followers``."""
    nodes = read_node_text_ids(spark, nodes_path, fmt)
    lines = read_line_table(spark, edges_path, fmt)
    edges = parse_string_edges(lines, on_bad="drop")
    counts = degrees.follower_count(edges, nodes)
    write_delimited(counts, output, "\t")
    return counts


def degree_count_job(spark: SparkSession, input_path: str, output: str, fmt: str = "text") -> DataFrame:
    """Rows per source id divisible by 100, written as ``(id,degree)``."""
    counts = degrees.degree_count(read_edge_input(spark, input_path, fmt, "ignored"), key="src")
    write_formatted(counts, output, "(%s,%s)")
    return counts


def degree_count_dataset_job(spark: SparkSession, input_path: str, output: str,
                             fmt: str = "text") -> DataFrame:
    """Non-null targets per source id divisible by 100, as headerless CSV."""
    counts = degrees.degree_count_non_null(read_edge_input(spark, input_path, fmt, "optional"))
    write_csv(counts, output)
    return counts


def follow_file_degrees_job(spark: SparkSession, input_path: str, output: str, fmt: str = "text") -> DataFrame:
    """Lines and named targets per follower id divisible by 100, written as
    ``id<TAB>degree<TAB>targets``.  Lines without a numeric first field are
    passed over, and the target may be missing or be any text."""
    counts = degrees.follow_line_degrees(read_line_table(spark, input_path, fmt))
    write_delimited(counts, output)
    return counts


def follower_ranking_job(spark: SparkSession, follows_path: str, nodes_path: str, output: str,
                         fmt: str = "text") -> DataFrame:
    """All listed accounts by followers, written as ``position<TAB>id<TAB>followers``
    lines in order within each file and from file to file."""
    nodes = read_node_text_ids(spark, nodes_path, fmt).select(F.col("id").cast("bigint").alias("id"))
    ranking = degrees.follower_ranking(read_edge_input(spark, follows_path, fmt, "optional"), nodes)
    write_delimited(ranking, output, sort_by=["position"])
    return ranking


def _report(df: DataFrame, output: str) -> DataFrame:
    """Write a one-row count as headerless CSV and print it."""
    write_csv(df, output)
    row = df.sparkSession.read.schema(df.schema).csv(output).first()
    print(", ".join(f"{k}={v}" for k, v in row.asDict().items()))
    return df


def transitive_triad_count_job(spark: SparkSession, input_path: str, output: str,
                               fmt: str = "text") -> DataFrame:
    return _report(triangles.transitive_triad_count(read_edge_input(spark, input_path, fmt)), output)


def transitive_triads_job(spark: SparkSession, input_path: str, output: str, fmt: str = "text") -> DataFrame:
    t = triangles.transitive_triads(read_edge_input(spark, input_path, fmt), strategy="broadcast")
    return _report(t.agg(F.count(F.lit(1)).alias("n")), output)


def ordered_triangle_triples_job(spark: SparkSession, input_path: str, output: str,
                                 fmt: str = "text") -> DataFrame:
    t = triangles.ordered_triangle_triples(read_edge_input(spark, input_path, fmt), strategy="broadcast")
    return _report(t.agg(F.count(F.lit(1)).alias("n")), output)


def triangle_edges_job(spark: SparkSession, input_path: str, output: str, fmt: str = "text") -> DataFrame:
    t = triangles.triangle_edges(read_edge_input(spark, input_path, fmt))
    pairs = t.agg(F.count(F.lit(1)).alias("pairs"))
    return _report(pairs.select("pairs", F.floor(F.col("pairs") / 3).cast("bigint").alias("reported")), output)


def rank_by_mass_job(spark: SparkSession, links_path: str, ranks_path: str, output: str,
                     fmt: str = "text", passes: int = 10, head: int = 10000) -> DataFrame:
    """Ten passes of the mass-based update, each from the stored ranks (the
    update never feeds its result back, so every pass gives the same
    table) and stored before the next; the ``head`` lowest ids are written as
    ``id,rank`` lines."""
    links = read_edge_input(spark, links_path, fmt)
    stored = read_rank_input(spark, ranks_path, fmt)
    checkpoint_dir(spark)
    updated = stored
    for _ in range(passes):
        updated = ranks.rank_step_by_mass(links, stored).checkpoint()
    result = ranks.rank_head(updated, head)
    write_delimited(result, output, ",")
    return result


def rank_by_count_job(spark: SparkSession, links_path: str, ranks_path: str, output: str,
                      fmt: str = "text") -> DataFrame:
    """One count-based update, written as ``id,New Rank: rank`` lines."""
    result = ranks.rank_step_by_count(read_edge_input(spark, links_path, fmt),
                                      read_rank_input(spark, ranks_path, fmt))
    write_formatted(result, output, "%s,New Rank: %s")
    return result


def pagerank_job(spark: SparkSession, links_path: str, ranks_path: str, output: str,
                 fmt: str = "text", passes: int = 10) -> DataFrame:
    """Ten PageRank passes from the stored ranks, written as ``id,rank``."""
    links = read_edge_input(spark, links_path, fmt)
    stored = read_rank_input(spark, ranks_path, fmt)
    result = ranks.pagerank(links, stored, iterations=passes, sink_id=ranks.DANGLING,
                            use_stored_ranks=True)
    write_delimited(result, output, ",")
    return result


def pagerank_resume_job(spark: SparkSession, links_path: str, ranks_path: str, state_dir: str,
                        output: str, fmt: str = "text", passes: int = 10,
                        stop_after: int | None = None) -> DataFrame | None:
    """Restartable PageRank: finished passes are kept under ``state_dir``; a
    rerun continues after the last one and finally writes ``id,rank``.

    A finished output is left as it is.  One whose writing was stopped before
    it was committed holds no result files yet and is written again.
    """
    links = read_edge_input(spark, links_path, fmt)
    stored = read_rank_input(spark, ranks_path, fmt)
    result = ranks.pagerank_resumable(links, stored, state_dir, passes, stop_after=stop_after)
    if result is not None and not _is_finished(spark, output):
        write_delimited(result, output, ",", mode="append")
    return result


def _is_finished(spark: SparkSession, output: str) -> bool:
    """Whether a job has committed its output; other files there are an error."""
    path = spark._jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    names = [f.getPath().getName() for f in fs.listStatus(path)]
    if "_SUCCESS" not in names and any(not n.startswith(("_", ".")) for n in names):
        raise FileExistsError(f"{output} holds files of an unfinished or another job")
    return "_SUCCESS" in names


def initial_ranks_job(spark: SparkSession, links_path: str, output: str, fmt: str = "text") -> DataFrame:
    """``1/N`` for every linked page plus ``0,0.0``, written as ``id,rank``."""
    result = ranks.uniform_ranks(read_edge_input(spark, links_path, fmt))
    write_delimited(result, output, ",")
    return result


# ---------------------------------------------------------------- read-back

def read_tab_counts(spark: SparkSession, path: str, key: str = "word", key_type: str = "string") -> DataFrame:
    """Parse ``key<TAB>n`` lines, splitting at the last tab."""
    l = read_lines(spark, path)
    m = F.regexp_extract("line", "(?s)^(.*)\\t([0-9]+)\\z", 1)
    n = F.regexp_extract("line", "(?s)^(.*)\\t([0-9]+)\\z", 2)
    return l.select(m.cast(key_type).alias(key), n.cast("bigint").alias("n"))


def read_tuples(spark: SparkSession, path: str, key: str, value: str, key_type: str = "string") -> DataFrame:
    """Parse ``(key,value)`` lines; the key may itself hold commas."""
    l = read_lines(spark, path)
    pat = "(?s)^\\((.*),(-?[0-9]+)\\)\\z"
    return l.select(F.regexp_extract("line", pat, 1).cast(key_type).alias(key),
                    F.regexp_extract("line", pat, 2).cast("bigint").alias(value))


def read_rank_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``id,New Rank: rank`` lines."""
    l = read_lines(spark, path)
    pat = "(?s)^(-?[0-9]+),New Rank: (.*)\\z"
    return l.select(F.regexp_extract("line", pat, 1).cast("bigint").alias("id"),
                    F.regexp_extract("line", pat, 2).cast("double").alias("rank"))


# ---------------------------------------------------------------- queries

def word_count_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "word_count")
    word_count_job(spark, table_path(root, "text_lines"), out, "parquet")
    return read_tab_counts(spark, out)


def word_count_single_space_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "word_count_single_space")
    word_count_single_space_job(spark, table_path(root, "text_lines"), out, "parquet")
    return read_tuples(spark, out, "word", "n")


def follower_count_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "follower_count")
    follower_count_job(spark, table_path(root, "user_nodes"), table_path(root, "edge_lines"), out, "parquet")
    return read_tab_counts(spark, out, "id", "bigint").withColumnRenamed("n", "followers")


def degree_count_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "degree_count")
    degree_count_job(spark, table_path(root, "follow_edges"), out, "parquet")
    return read_tuples(spark, out, "id", "degree", "bigint")


def degree_count_dataset_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "degree_count_dataset")
    degree_count_dataset_job(spark, table_path(root, "follow_edges"), out, "parquet")
    return spark.read.schema(COUNT_SCHEMA).csv(out)


def follow_file_degrees_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "follow_file_degrees")
    follow_file_degrees_job(spark, table_path(root, "edge_lines"), out, "parquet")
    return spark.read.schema("id bigint, degree bigint, targets bigint").csv(out, sep="\t")


def follower_ranking_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "follower_ranking")
    follower_ranking_job(spark, table_path(root, "follow_edges"), table_path(root, "user_nodes"), out, "parquet")
    return spark.read.schema("position bigint, id bigint, followers bigint").csv(out, sep="\t")


def _count_query(job, name: str, schema: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        out = new_work_path(spark, name)
        job(spark, table_path(root, "follow_edges"), out, "parquet")
        return spark.read.schema(schema).csv(out)
    run.__name__ = f"{name}_query"
    run.__doc__ = f"Run ``{job.__name__}`` over ``follow_edges`` and read the reported row back."
    return run


transitive_triad_count_job_query = _count_query(transitive_triad_count_job, "transitive_triad_count", "n bigint")
transitive_triads_job_query = _count_query(transitive_triads_job, "transitive_triads", "n bigint")
ordered_triangle_triples_job_query = _count_query(ordered_triangle_triples_job, "ordered_triangle_triples",
                                                  "n bigint")
triangle_edges_job_query = _count_query(triangle_edges_job, "triangle_edges", "pairs bigint, reported bigint")


def rank_by_mass_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "rank_by_mass")
    rank_by_mass_job(spark, table_path(root, "web_links"), table_path(root, "page_ranks"), out, "parquet")
    return read_rank_input(spark, out)


def rank_by_count_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "rank_by_count")
    rank_by_count_job(spark, table_path(root, "web_links"), table_path(root, "page_ranks"), out, "parquet")
    return read_rank_report(spark, out)


def pagerank_job_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "pagerank")
    pagerank_job(spark, table_path(root, "web_links"), table_path(root, "page_ranks"), out, "parquet")
    return read_rank_input(spark, out)


def pagerank_resume_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the restartable job as three runs: one stopped after three passes,
    one stopped after four more, and one that finishes."""
    state = new_work_path(spark, "pagerank_state")
    out = new_work_path(spark, "pagerank_resumed")
    args = (spark, table_path(root, "web_links"), table_path(root, "page_ranks"), state, out, "parquet")
    pagerank_resume_job(*args, stop_after=3)
    pagerank_resume_job(*args, stop_after=4)
    pagerank_resume_job(*args)
    return read_rank_input(spark, out)


def initial_ranks_links_query(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_path(spark, "initial_ranks")
    initial_ranks_job(spark, table_path(root, "web_links"), out, "parquet")
    return read_rank_input(spark, out)


# ---------------------------------------------------------------- CLI

JOBS = {
    "word-count": (word_count_job, 2),
    "word-count-single-space": (word_count_single_space_job, 2),
    "follower-count": (follower_count_job, 3),
    "degree-count": (degree_count_job, 2),
    "degree-count-dataset": (degree_count_dataset_job, 2),
    "transitive-triad-count": (transitive_triad_count_job, 2),
    "transitive-triads": (transitive_triads_job, 2),
    "ordered-triangle-triples": (ordered_triangle_triples_job, 2),
    "triangle-edges": (triangle_edges_job, 2),
    "rank-by-mass": (rank_by_mass_job, 3),
    "rank-by-count": (rank_by_count_job, 3),
    "pagerank": (pagerank_job, 3),
    "pagerank-resume": (pagerank_resume_job, 4),
    "initial-ranks": (initial_ranks_job, 2),
    "follow-file-degrees": (follow_file_degrees_job, 2),
    "follower-ranking": (follower_ranking_job, 3),
    "friend-circles": (searches.friend_circles_job, 2),
    "click-depth": (searches.click_depth_job, 2),
    "link-structure": (searches.link_structure_job, 2),
    "follower-history": (searches.follower_history_job, 2),
    "document-keywords": (searches.document_keywords_job, 2),
    "inverted-index": (searches.inverted_index_job, 2),
    "communities": (searches.communities_job, 2),
    "core-numbers": (searches.core_numbers_job, 2),
    "degrees-of-separation": (searches.degrees_of_separation_job, 2),
    "follower-spikes": (searches.follower_spikes_job, 2),
    "next-words": (searches.next_words_job, 2),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="weft-jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("paths", nargs="+", help="input locations, then the output location")
    parser.add_argument("--format", default="text", help="input format: text, parquet, orc, ...")
    args = parser.parse_args(argv)
    fn, n_paths = JOBS[args.job]
    if len(args.paths) != n_paths:
        parser.error(f"{args.job} takes {n_paths} locations, got {len(args.paths)}")
    from weft.session import build_session
    spark = build_session(app_name=f"weft-{args.job}")
    fn(spark, *args.paths, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())


# ---------------------------------------------------------------- expected-result SQL

# Followers over raw lines with text ids (DuckDB), views ``user_nodes``, ``edge_lines``.
FOLLOWER_COUNT_JOB_SQL = """
WITH e AS (SELECT split_part(line, ',', 2) AS dst FROM edge_lines
           WHERE regexp_matches(line, '^[^,]*,[^,]+,*$')),
c AS (SELECT dst, count(*) AS followers FROM e GROUP BY dst)
SELECT n.id, coalesce(c.followers, 0)::BIGINT AS followers
FROM (SELECT DISTINCT id FROM user_nodes) n LEFT JOIN c ON c.dst = CAST(n.id AS VARCHAR)
"""


# Lines and named targets per follower id (DuckDB), view ``edge_lines``.
FOLLOW_FILE_DEGREES_SQL = """
WITH f AS (SELECT regexp_replace(split_part(line, ',', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS a,
                  split_part(line, ',', 2) AS b FROM edge_lines),
p AS (SELECT TRY_CAST(a AS BIGINT) AS id, regexp_matches(b, '[^\\x00-\\x20]') AS named
      FROM f WHERE regexp_full_match(a, '[+-]?[0-9]+'))
SELECT id, count(*)::BIGINT AS degree, (count(*) FILTER (named))::BIGINT AS targets FROM p WHERE id % 100 = 0 GROUP BY id
"""

# All listed accounts by distinct followers (DuckDB), views ``user_nodes``, ``follow_edges``.
FOLLOWER_RANKING_SQL = """
WITH f AS (SELECT dst AS id, count(DISTINCT src) AS n FROM follow_edges WHERE src <> dst GROUP BY dst),
a AS (SELECT DISTINCT u.id, coalesce(f.n, 0) AS followers FROM user_nodes u LEFT JOIN f USING (id))
SELECT row_number() OVER (ORDER BY followers DESC, id) AS position, id, followers FROM a
"""


def _count_of(sql: str, name: str = "n") -> str:
    return f"SELECT count(*)::BIGINT AS {name} FROM ({sql})"


def _count_queries():
    from weft.plans import graph
    return (_count_of(graph.TRANSITIVE_TRIADS_SQL), _count_of(graph.ORDERED_TRIANGLE_TRIPLES_SQL),
            f"SELECT pairs, (pairs // 3)::BIGINT AS reported FROM ({_count_of(graph.TRIANGLE_EDGES_SQL, 'pairs')})")


TRANSITIVE_TRIADS_JOB_SQL, ORDERED_TRIANGLE_TRIPLES_JOB_SQL, TRIANGLE_EDGES_JOB_SQL = _count_queries()
