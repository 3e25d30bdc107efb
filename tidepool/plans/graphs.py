"""Graph jobs over vertex lines (``id|name|n``) and edge lines (``src,dst,weight``).

Lines are loaded leniently: invalid lines are skipped and kept as rejects.
Vertex ids may repeat across lines; every valid line is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.graph import connected_components, pagerank, steps_from_best_connected, vertex_degrees
from tidepool.session import work_dir
from tidepool.sources.feeds import read_feed
from tidepool.sources.text import parse_delimited
from tidepool.sources.upsert import quarantine


VERTEX_FIELDS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())]
)
EDGE_FIELDS = T.StructType(
    [T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()), T.StructField("weight", T.IntegerType())]
)


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Adds id (bigint), name (exact, leading space kept), n (int) and ``valid``: exactly three '|' fields."""
    return parse_delimited(lines, VERTEX_FIELDS, sep="|")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Adds src, dst (bigint), weight (int) and ``valid``: exactly three ',' fields, all integers without spaces."""
    return parse_delimited(lines, EDGE_FIELDS, sep=",")


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vertex_lines(read_feed(spark, data_dir, "vertex_lines"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edge_lines(read_feed(spark, data_dir, "edge_lines"))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vertex lines with name and number nested: line_id, id, attr struct<name, n>."""
    return _vertices(spark, data_dir).where("valid").select(
        "line_id", "id", F.struct("name", "n").alias("attr")
    )


def graph_edges_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid edge lines: line_id, src, dst, weight (repeats and self loops kept)."""
    return _edges(spark, data_dir).where("valid").select("line_id", "src", "dst", "weight")


def graph_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Skipped lines of both files: kind ('vertex' or 'edge'), line_id, line."""
    v = _vertices(spark, data_dir).where(~F.col("valid")).select(F.lit("vertex").alias("kind"), "line_id", "line")
    e = _edges(spark, data_dir).where(~F.col("valid")).select(F.lit("edge").alias("kind"), "line_id", "line")
    return quarantine(v.unionByName(e), table_path or work_dir(spark, "graph_rejects"), ["line_id", "kind"])


def graph_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: vertex_rows, distinct_vertex_ids, vertex_rejects, edge_rows, edge_rejects.

    Both files feed one aggregate through a tagged union, so the counts come
    from a single job without joining one-row tables.
    """
    v = _vertices(spark, data_dir).select(F.lit(True).alias("is_vertex"), "valid", "id")
    e = _edges(spark, data_dir).select(F.lit(False).alias("is_vertex"), "valid", F.lit(None).cast("long").alias("id"))
    both = v.unionByName(e)
    return both.agg(
        F.count_if(F.col("is_vertex") & F.col("valid")).alias("vertex_rows"),
        F.count_distinct(F.when(F.col("is_vertex") & F.col("valid"), F.col("id"))).alias("distinct_vertex_ids"),
        F.count_if(F.col("is_vertex") & ~F.col("valid")).alias("vertex_rejects"),
        F.count_if(~F.col("is_vertex") & F.col("valid")).alias("edge_rows"),
        F.count_if(~F.col("is_vertex") & ~F.col("valid")).alias("edge_rejects"),
    )


def graph_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree and outgoing weight of every vertex (vertex lines and edge endpoints)."""
    ids = graph_vertices(spark, data_dir).select("id")
    return vertex_degrees(ids, graph_edges_parsed(spark, data_dir)).select("id", "out_edges", "in_edges", "out_weight")


def graph_connected_components(spark: SparkSession, data_dir: str, max_rounds: int = 60) -> DataFrame:
    """Component (smallest reachable vertex id) of every vertex; fails if not converged in ``max_rounds``."""
    ids = graph_vertices(spark, data_dir).select("id")
    return connected_components(ids, graph_edges_parsed(spark, data_dir), max_rounds=max_rounds)


def graph_pagerank(spark: SparkSession, data_dir: str, tolerance: float = 1e-3) -> DataFrame:
    """Importance of every vertex: the share of time that a random walker spends there. Columns: id, score."""
    ids = graph_vertices(spark, data_dir).select("id")
    return pagerank(ids, graph_edges_parsed(spark, data_dir), tolerance=tolerance)


def graph_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of separation: steps from the best-connected vertex to every vertex. Columns: id, hops."""
    ids = graph_vertices(spark, data_dir).select("id")
    return steps_from_best_connected(ids, graph_edges_parsed(spark, data_dir))


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
GRAPH_PARSE_CTE = r"""
WITH vp AS (SELECT line_id, string_split(line, '|') AS f FROM vertex_lines),
v AS (
  SELECT line_id, len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS valid,
    TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS n
  FROM vp
),
ep AS (SELECT line_id, string_split(line, ',') AS f FROM edge_lines),
e AS (
  SELECT line_id, len(f) = 3
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS valid,
    TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst, TRY_CAST(f[3] AS INTEGER) AS weight
  FROM ep
)
"""

GRAPH_LOAD_COUNTS_SQL = GRAPH_PARSE_CTE + """
SELECT (SELECT count(*) FROM v WHERE valid) AS vertex_rows,
  (SELECT count(DISTINCT id) FROM v WHERE valid) AS distinct_vertex_ids,
  (SELECT count(*) FROM v WHERE NOT valid) AS vertex_rejects,
  (SELECT count(*) FROM e WHERE valid) AS edge_rows,
  (SELECT count(*) FROM e WHERE NOT valid) AS edge_rejects
"""

GRAPH_VERTICES_SQL = GRAPH_PARSE_CTE + "SELECT line_id, id, {'name': name, 'n': n} AS attr FROM v WHERE valid"

GRAPH_EDGES_PARSED_SQL = GRAPH_PARSE_CTE + "SELECT line_id, src, dst, weight FROM e WHERE valid"

GRAPH_VERTEX_DEGREES_SQL = GRAPH_PARSE_CTE + """
, ids AS (
  SELECT id FROM v WHERE valid UNION SELECT src FROM e WHERE valid UNION SELECT dst FROM e WHERE valid
)
SELECT ids.id,
  (SELECT count(*) FROM e WHERE valid AND e.src = ids.id) AS out_edges,
  (SELECT count(*) FROM e WHERE valid AND e.dst = ids.id) AS in_edges,
  (SELECT coalesce(sum(weight), 0) FROM e WHERE valid AND e.src = ids.id) AS out_weight
FROM ids
"""

GRAPH_CONNECTED_COMPONENTS_SQL = GRAPH_PARSE_CTE.replace("WITH vp AS", "WITH RECURSIVE vp AS", 1) + """
, ids AS (
  SELECT id FROM v WHERE valid UNION SELECT src FROM e WHERE valid UNION SELECT dst FROM e WHERE valid
),
und AS (SELECT src AS a, dst AS b FROM e WHERE valid UNION SELECT dst, src FROM e WHERE valid),
reach(id, r) AS (
  SELECT id, id FROM ids
  UNION
  SELECT reach.id, und.b FROM reach JOIN und ON und.a = reach.r
)
SELECT id, min(r) AS component FROM reach GROUP BY id
"""
