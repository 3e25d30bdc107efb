"""Graph tables: vertices ``(id, attr)`` and valued edges ``(src, dst, weight)``.

Degrees are one grouped aggregate over both endpoints. Importance (PageRank) and
steps from a start (breadth-first search) pass values along the edges, round by
round, until nothing changes enough to matter. Connected components
alternate large-star and small-star steps over the edge set until it is a
forest of stars centred on each component's smallest vertex; the rounds grow
with the logarithm of the graph size, not its diameter, and are bounded. The
edge set is checkpointed every round to keep the plan short and survive lost
executors. Hub vertices only appear as grouping and join keys, where partial
aggregation and AQE's skew-join split absorb them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root, work_dir


# First round that leaps to the end of a shrinking series; the next leaps are at twice and four times that and so on.
# What a leap makes worse (scores that swing to and fro) has died away by the next one.
_FIRST_LEAP = 8


class ComponentsNotConverged(RuntimeError):
    """Labels still changed when the round limit was reached."""


class ScoresNotConverged(RuntimeError):
    """Scores still changed by too much when the round limit was reached."""


class SearchNotFinished(RuntimeError):
    """Vertices were still being reached when the round limit was reached."""


def vertex_degrees(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: out_edges, in_edges and out_weight (0 when none).

    Vertices are the ids of ``vertex_ids`` plus every edge endpoint; each edge
    row counts once (repeats included) and a self loop adds to both degrees.
    One aggregate over a tagged union: partial aggregation absorbs hub vertices.
    """
    zero = F.lit(0).cast("long")
    parts = (
        edges.select(F.col("src").alias("id"), F.lit(1).cast("long").alias("o"), zero.alias("i"), F.col("weight").cast("long").alias("w"))
        .unionByName(edges.select(F.col("dst").alias("id"), zero.alias("o"), F.lit(1).cast("long").alias("i"), zero.alias("w")))
        .unionByName(vertex_ids.select("id", zero.alias("o"), zero.alias("i"), zero.alias("w")))
    )
    return parts.groupBy("id").agg(
        F.sum("o").alias("out_edges"), F.sum("i").alias("in_edges"), F.sum("w").alias("out_weight")
    )


def _star_step(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over undirected edges ``(u, v)`` stored once per direction.

    Large-star links every larger neighbour of ``u`` to the smallest node of
    ``u``'s closed neighbourhood; small-star links ``u`` and its smaller
    neighbours to the smallest of them. Both keep components intact and turn
    each component into a star around its smallest node.
    """
    # Edges are distinct pairs with u > v, so the two directions never collide.
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if large:
        near = both
    else:
        near = both.where(F.col("v") < F.col("u"))
    low = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    if large:
        out = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = near.join(low, "u")
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            low.select("u", F.col("m").alias("v"))
        )
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one edge to a smaller node and no edge points at such a node."""
    branching = edges.groupBy("u").count().where(F.col("count") > 1).limit(1).count()
    chained = edges.join(edges.select(F.col("u").alias("v")).distinct(), "v").limit(1).count()
    return branching == 0 and chained == 0


def connected_components(
    vertex_ids: DataFrame,
    edges: DataFrame,
    *,
    max_rounds: int = 60,
) -> DataFrame:
    """Component of every vertex: the smallest vertex id reachable from it (edges undirected).

    Uses alternating large-star and small-star steps (Kiveris et al., 2014),
    which need a number of rounds logarithmic in the graph size rather than
    its diameter. Every step is grouped aggregates and joins on the vertex
    id; each round's edge set is checkpointed. Raises
    :class:`ComponentsNotConverged` if the edge set still changes after
    ``max_rounds`` rounds.
    """
    spark = vertex_ids.sparkSession
    checkpoint_root(spark)
    # Each undirected edge once, as (u, v) with u > v.
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    for round_no in range(max_rounds + 1):
        if _is_star_forest(current):
            break
        if round_no == max_rounds:
            raise ComponentsNotConverged(f"edges still changing after {max_rounds} rounds")
        current = _star_step(_star_step(current, large=True), large=False).checkpoint(eager=True)
    ids = vertex_ids.select("id").unionByName(edges.select(F.col("src").alias("id"))).unionByName(
        edges.select(F.col("dst").alias("id"))
    ).distinct()
    # Every edge now points from a node to its component's smallest node.
    centre = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return ids.join(centre, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _all_ids(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return vertex_ids.select("id").unionByName(ends).distinct()


def pagerank(
    vertex_ids: DataFrame, edges: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-3, max_rounds: int = 500
) -> DataFrame:
    """Share of time that a random walker spends at each vertex: id, score; the scores sum to 1.

    The walker follows a random outgoing link with probability ``damping`` and
    else jumps to any vertex, as it does from a vertex without links. Repeated
    edges and self loops count.

    Rounds stop once no score changed by more than ``tolerance / 100`` of itself. The
    walks that matter are far shorter than a hundred steps, so each score is
    then within ``tolerance`` of the exact one. What circles in a closed group of vertices
    shrinks by ``damping`` a round; the rest of that series is added at once, now and then.
    Raises :class:`ScoresNotConverged` after ``max_rounds``.
    """
    checkpoint_root(vertex_ids.sparkSession)
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    leaving = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    links = links.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("share")).checkpoint()
    ids = _all_ids(vertex_ids, edges).join(leaving.select(F.col("src").alias("id"), "out"), "id", "left")
    scores = ids.select("id", F.col("out").isNull().alias("ends_here"), F.lit(1.0).alias("score")).checkpoint()
    resting = F.coalesce(F.sum(F.when(F.col("ends_here"), F.col("score"))), F.lit(0.0)).alias("resting")
    total, at_ends = scores.agg(F.count(F.lit(1)), resting).first()
    # Scores are kept as multiples of the mean, so that they don't get smaller with the graph.
    least, rest_of_series = 1 - damping, damping / (1 - damping)
    for round_no in range(1, max_rounds + 1 if total else 1):
        passed = links.join(scores, links["src"] == scores["id"]).select(
            F.col("dst").alias("id"), (F.col("score") * F.col("share")).alias("got"), F.lit(None).alias("old"), F.lit(None).alias("ends_here")
        )
        kept = scores.select("id", F.lit(0.0).alias("got"), F.col("score").alias("old"), "ends_here")
        new = least + damping * at_ends / total + damping * F.sum("got")
        stepped = passed.unionByName(kept).groupBy("id").agg(
            F.max("ends_here").alias("ends_here"), new.alias("new"), F.max("old").alias("old")
        )
        change = F.col("new") - F.col("old")
        leaps = round_no >= _FIRST_LEAP and round_no & (round_no - 1) == 0
        ahead = F.greatest(F.lit(least), F.col("new") + rest_of_series * change) if leaps else F.col("new")
        scores = stepped.select("id", "ends_here", ahead.alias("score"), "new", (F.abs(change) / F.col("new")).alias("change")).checkpoint()
        most, at_ends = scores.agg(F.max("change"), resting).first()
        if most <= tolerance / 100:
            return scores.select("id", (F.col("new") / total).alias("score"))
    if total:
        raise ScoresNotConverged(f"scores still changing after {max_rounds} rounds")
    return scores.select("id", "score")


def steps_from_best_connected(vertex_ids: DataFrame, edges: DataFrame, *, max_rounds: int = 100_000) -> DataFrame:
    """Fewest edges from the vertex with the most neighbours to each vertex: id, hops (null if out of reach).

    Direction, repeated edges and self loops don't matter; of several best
    connected vertices the smallest id is the start. Each round reaches the
    neighbours of the vertices reached last. Those can only lie one step back, on
    the same step or one step on, so a round compares them with two steps, not with everything
    reached so far. There are as many rounds as steps to the farthest vertex.
    """
    spark = vertex_ids.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    near = both.where("src != dst").distinct().checkpoint()
    ids = _all_ids(vertex_ids, edges)
    counted = near.select(F.col("src").alias("id"), F.lit(1).alias("n")).unionByName(ids.select("id", F.lit(0).alias("n")))
    start = counted.groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").select("id").first()
    if start is None:
        return ids.withColumn("hops", F.lit(None).cast("int"))
    folder = work_dir(spark, "steps")
    before = None
    last = spark.createDataFrame([start], "id long")
    for hops in range(max_rounds):
        last.write.parquet(f"{folder}/hops={hops}")
        last = spark.read.schema("id long").parquet(f"{folder}/hops={hops}")
        if last.isEmpty():
            reached = spark.read.schema("id long, hops int").parquet(folder)
            return ids.join(reached, "id", "left")
        reached = near.join(last.withColumnRenamed("id", "src"), "src", "left_semi").select(F.col("dst").alias("id")).distinct()
        before, known = last, last if before is None else last.unionByName(before)
        last = reached.join(known, "id", "left_anti")
    raise SearchNotFinished(f"vertices still being reached after {max_rounds} rounds")
