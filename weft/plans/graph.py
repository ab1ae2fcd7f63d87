"""Graph-shape and triangle-pattern queries over ``follow_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import graph as g
from weft.operators import triangles as t
from weft.plans.followers import edges

# DuckDB SQL stating the expected result, over a view ``follow_edges``.
_E = "(SELECT src, dst FROM follow_edges WHERE dst IS NOT NULL)"
_S = f"(SELECT DISTINCT src, dst FROM {_E})"
_U = f"(SELECT src AS x, dst AS y FROM {_E} UNION SELECT dst, src FROM {_E})"
_SIMPLE = f"(SELECT DISTINCT least(src, dst) AS x, greatest(src, dst) AS y FROM {_E} WHERE src <> dst)"
_SIMPLE_SYM = f"(SELECT x, y FROM {_SIMPLE} UNION ALL SELECT y, x FROM {_SIMPLE})"

REVERSE_EDGES_SQL = "SELECT dst AS src, src AS dst FROM follow_edges"

SYMMETRIZE_EDGES_SQL = f"SELECT src, dst FROM {_E} UNION ALL SELECT dst, src FROM {_E}"

ADJACENCY_LISTS_SQL = f"""
SELECT src AS id, list_sort(list(dst)) AS neighbors FROM ({SYMMETRIZE_EDGES_SQL}) GROUP BY src
"""

ADJACENCY_SETS_SQL = f"""
SELECT x AS id, list_sort(list(DISTINCT y)) AS neighbors FROM {_U} GROUP BY x
"""

ADJACENCY_ENTRIES_SQL = f"""
SELECT src AS id, dst AS neighbor, count(*)::BIGINT AS count FROM ({SYMMETRIZE_EDGES_SQL}) GROUP BY src, dst
"""

COMMON_TARGET_WEDGE_COUNT_SQL = f"SELECT dst AS id, (count(*) * count(*))::BIGINT AS wedges FROM {_E} GROUP BY dst"

COMMON_TARGET_WEDGES_SQL = f"""
SELECT e1.src AS a, e1.dst AS b, e2.src AS c FROM {_E} e1 JOIN {_E} e2 ON e1.dst = e2.dst
"""

COMMON_NEIGHBOR_PAIRS_SQL = f"""
SELECT DISTINCT p.y AS a, q.y AS b FROM {_U} p JOIN {_U} q ON p.x = q.x
"""

MUTUAL_FOLLOWS_SQL = f"""
SELECT DISTINCT p.src AS a, p.dst AS b FROM {_S} p JOIN {_S} q ON p.src = q.dst AND p.dst = q.src
WHERE p.src < p.dst
"""

TRANSITIVE_TRIADS_SQL = f"""
SELECT DISTINCT ab.src AS a, ab.dst AS b, cb.src AS c
FROM {_S} ab JOIN {_S} cb ON ab.dst = cb.dst JOIN {_S} ac ON ac.src = ab.src AND ac.dst = cb.src
"""

TRANSITIVE_TRIAD_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n
FROM {_E} ab JOIN {_E} cb ON ab.dst = cb.dst JOIN {_E} ca ON ca.src = cb.src AND ca.dst = ab.src
"""

ORDERED_TRIANGLE_TRIPLES_SQL = f"""
SELECT DISTINCT ab.x AS a, ab.y AS b, ac.y AS c
FROM {_U} ab JOIN {_U} ac ON ab.x = ac.x JOIN {_U} bc ON bc.x = ab.y AND bc.y = ac.y
WHERE ac.y <> ab.y
"""

TRIANGLE_EDGES_SQL = f"""
SELECT DISTINCT ab.x AS a, ab.y AS b FROM {_U} ab
WHERE EXISTS (SELECT 1 FROM {_U} ma JOIN {_U} mb ON ma.x = mb.x WHERE ma.y = ab.x AND mb.y = ab.y)
"""

TRIANGLE_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n
FROM {_SIMPLE} e1 JOIN {_SIMPLE} e2 ON e1.y = e2.x JOIN {_SIMPLE} e3 ON e3.x = e1.x AND e3.y = e2.y
"""

NODE_TRIANGLE_COUNT_SQL = f"""
WITH tri AS (
  SELECT e1.x AS u, e1.y AS v, e2.y AS w
  FROM {_SIMPLE} e1 JOIN {_SIMPLE} e2 ON e1.y = e2.x JOIN {_SIMPLE} e3 ON e3.x = e1.x AND e3.y = e2.y),
per AS (SELECT id, count(*) AS c FROM (SELECT u AS id FROM tri UNION ALL SELECT v FROM tri
        UNION ALL SELECT w FROM tri) GROUP BY id),
ids AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges WHERE dst IS NOT NULL)
SELECT ids.id, coalesce(per.c, 0)::BIGINT AS triangles FROM ids LEFT JOIN per ON per.id = ids.id
"""

CLUSTERING_COEFFICIENT_SQL = f"""
WITH t AS ({NODE_TRIANGLE_COUNT_SQL}),
d AS (SELECT x AS id, count(*) AS degree FROM {_SIMPLE_SYM} GROUP BY x)
SELECT t.id, coalesce(d.degree, 0)::BIGINT AS degree, t.triangles,
       CASE WHEN coalesce(d.degree, 0) >= 2 THEN 2.0e0 * t.triangles / (d.degree * (d.degree - 1)) END
         AS coefficient
FROM t LEFT JOIN d ON d.id = t.id
"""

EDGE_COMMON_NEIGHBORS_SQL = f"""
SELECT e.x AS a, e.y AS b, count(m.y)::BIGINT AS common
FROM {_SIMPLE} e
LEFT JOIN {_SIMPLE_SYM} m ON m.x = e.x AND EXISTS (SELECT 1 FROM {_SIMPLE_SYM} k WHERE k.x = e.y AND k.y = m.y)
GROUP BY e.x, e.y
"""


def reverse_edges(spark: SparkSession, root: str) -> DataFrame:
    return g.reverse_edges(edges(spark, root))


def symmetrize_edges(spark: SparkSession, root: str) -> DataFrame:
    return g.symmetrize_edges(edges(spark, root))


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    return g.adjacency_lists(edges(spark, root))


def adjacency_sets(spark: SparkSession, root: str) -> DataFrame:
    return g.adjacency_sets(edges(spark, root))


def common_target_wedges(spark: SparkSession, root: str) -> DataFrame:
    return g.common_target_wedges(edges(spark, root))


def common_neighbor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return g.common_neighbor_pairs(edges(spark, root))


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    return g.mutual_follows(edges(spark, root))


def transitive_triads(spark: SparkSession, root: str) -> DataFrame:
    return t.transitive_triads(edges(spark, root))


def transitive_triad_count(spark: SparkSession, root: str) -> DataFrame:
    return t.transitive_triad_count(edges(spark, root))


def ordered_triangle_triples(spark: SparkSession, root: str) -> DataFrame:
    return t.ordered_triangle_triples(edges(spark, root))


def triangle_edges(spark: SparkSession, root: str) -> DataFrame:
    return t.triangle_edges(edges(spark, root))


def triangle_count(spark: SparkSession, root: str) -> DataFrame:
    return t.triangle_count(edges(spark, root))


def triangle_count_shuffle(spark: SparkSession, root: str) -> DataFrame:
    return t.triangle_count(edges(spark, root), strategy="shuffle")


def triangle_count_broadcast(spark: SparkSession, root: str) -> DataFrame:
    return t.triangle_count(edges(spark, root), strategy="broadcast")


def node_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    return t.node_triangle_count(edges(spark, root))


def clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    return t.clustering_coefficient(edges(spark, root))


def edge_common_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return t.edge_common_neighbors(edges(spark, root))


def adjacency_entries(spark: SparkSession, root: str) -> DataFrame:
    return g.adjacency_entries(edges(spark, root))


def common_target_wedge_count(spark: SparkSession, root: str) -> DataFrame:
    return g.common_target_wedge_count(edges(spark, root))
