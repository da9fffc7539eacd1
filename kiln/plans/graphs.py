"""Link-graph jobs over ``graph_edges``: neighbour lists, components, hop and weighted distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import graph, joins

HUB = 1


def edges(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "graph_edges")


def graph_adjacency(spark: SparkSession, base: str) -> DataFrame:
    return graph.adjacency(edges(spark, base))


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.connected_components(edges(spark, base))


def shortest_hops(spark: SparkSession, base: str) -> DataFrame:
    return graph.shortest_hops(edges(spark, base), HUB)


def shortest_distances(spark: SparkSession, base: str) -> DataFrame:
    return graph.shortest_distances(edges(spark, base), HUB)


def negative_cycle_check(spark: SparkSession, base: str) -> DataFrame:
    found = graph.has_negative_cycle(edges(spark, base), HUB)
    return spark.range(1).select(F.lit(found).alias("has_negative_cycle"))


def weight_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Summed weights of the directed links, as cells ``i, j, v``."""
    return edges(spark, base).filter("weight is not null").groupBy(F.col("src").alias("i"), F.col("dst").alias("j")).agg(F.sum("weight").alias("v"))


def graph_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours, degree, component and hops from the hub for every vertex, read from the weight
    matrix: a weight other than 0 in either direction is a link."""
    linked = session.cut_lineage(
        graph.edges_from_matrix(weight_matrix(spark, base), graph.vertices(edges(spark, base)), value="v"), "links"
    )
    found = graph.adjacency(linked).join(graph.connected_components(linked), "vertex")
    return found.join(graph.shortest_hops(linked, HUB).select("vertex", "hops"), "vertex", "left").select(
        "vertex", "neighbours", "degree", "component", "hops"
    )


def matrix_product(spark: SparkSession, base: str) -> DataFrame:
    """The directed weight matrix times itself: summed weight products over all walks of two edges."""
    weights = weight_matrix(spark, base)
    return joins.matmul(weights, weights).filter("v != 0").select("i", "j", F.col("v").alias("value"))


MATRIX_PRODUCT_SQL = """
WITH w AS (SELECT src AS i, dst AS j, CAST(sum(weight) AS BIGINT) AS v FROM graph_edges WHERE weight IS NOT NULL GROUP BY 1, 2)
SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS value FROM w a JOIN w b ON a.j = b.i GROUP BY 1, 2 HAVING sum(a.v * b.v) <> 0
"""

GRAPH_ADJACENCY_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM graph_edges WHERE src <> dst),
d AS (SELECT lo AS u, hi AS v FROM p UNION ALL SELECT hi, lo FROM p),
v AS (SELECT src AS vertex FROM graph_edges UNION SELECT dst FROM graph_edges)
SELECT v.vertex, coalesce(list_sort(list(d.v) FILTER (WHERE d.v IS NOT NULL)), []) AS neighbours,
       CAST(count(d.v) AS INTEGER) AS degree
FROM v LEFT JOIN d ON d.u = v.vertex GROUP BY v.vertex
"""


def grid_paths(spark: SparkSession, base: str) -> DataFrame:
    """Length of the shortest way of every path request on its obstacle grid."""
    session.prepare(spark)
    cells = session.table(spark, base, "grid_cells").withColumnRenamed("grid_id", "grid")
    named = {"grid_id": "grid", "start_r": "sr", "start_c": "sc", "goal_r": "gr", "goal_c": "gc"}
    found = graph.grid_paths(cells, session.table(spark, base, "path_requests").withColumnsRenamed(named))
    return found.withColumnsRenamed({new: old for old, new in named.items()})
