"""Approximate nearest neighbours by inner product: multiprobe p-stable hashing with exact reranking.

Vectors are scaled by the longest one and given one more component that makes
them all equally long, which turns the largest inner product into the smallest
distance. Each table projects them on a few random Gaussian directions and cuts
every projection into cells of equal width.

A neighbour need not share the query's bucket. How far its projections lie from
the query's follows a normal distribution that depends only on how near it is,
so every bucket has an estimated chance of holding it. A query visits the
buckets in falling order of that chance until they add up to the recall asked
for. The candidates of all tables are merged and ranked by their exact inner
product on the original vectors.

Buckets are dealt to shards by hash. A crowded bucket is spread over several
shards, and large query sets are split into blocks, so a task holds a bounded
number of vectors and queries whatever the data look like.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells run from -EDGE to EDGE; the outermost ones are open.
EDGE = 3
#: Vectors, and queries, that one task compares at a time.
SHARD_ROWS, QUERY_BLOCK = 65_536, 16_384
#: Rows from which the distance of true neighbours is estimated.
SAMPLE_ROWS, SAMPLE_QUERIES = 8_192, 256

_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


@dataclass
class Tables:
    """Random directions and offsets of every table, and what is known about the data."""

    directions: np.ndarray
    offsets: np.ndarray
    longest: float
    closeness: float
    chance: float
    shards: int
    #: For each crowded bucket, the number of shards that it is spread over.
    spread: dict[tuple[int, int], int] = field(default_factory=dict)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of data vectors: rows x tables x directions."""
        scaled = vectors / self.longest
        last = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        return np.einsum("ij,tkj->itk", np.column_stack([scaled, last]), self.directions)

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of queries, which are scaled to length one instead of padded."""
        scaled = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        return np.einsum("ij,tkj->itk", scaled, self.directions[:, :, :-1])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket number of each vector in each table."""
        cells = np.clip(np.floor(self.project(vectors) + self.offsets), -EDGE, EDGE).astype(np.int64) + EDGE
        return cells @ (2 * EDGE + 1) ** np.arange(cells.shape[2])

    def probes(self, projected: np.ndarray, table: int) -> np.ndarray:
        """Buckets to visit for one query's projections, likeliest first."""
        edges = np.arange(-EDGE + 1, EDGE + 1)
        numbers, chances = np.zeros(1, np.int64), np.ones(1)
        spread = math.sqrt(max(1e-6, 1 - self.closeness**2))
        for i, centre in enumerate(projected):
            below = np.interp((edges - self.offsets[table, i] - self.closeness * centre) / spread, _GRID, _NORMAL)
            share = np.diff(np.concatenate([[0.0], below, [1.0]]))
            chances = np.outer(chances, share).ravel()
            numbers = (numbers[:, None] + np.arange(len(share)) * (2 * EDGE + 1) ** i).ravel()
            # Buckets that together hold next to nothing are left out early, which bounds the list.
            order = np.argsort(-chances, kind="stable")
            order = order[: 1 + np.searchsorted(np.cumsum(chances[order]), 1 - 1e-3)]
            numbers, chances = numbers[order], chances[order]
        return numbers[: 1 + np.searchsorted(np.cumsum(chances), self.chance)]

    def shard(self, table: int, bucket: int | np.ndarray, part: int | np.ndarray) -> np.ndarray:
        salt = np.uint64((table + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        mixed = np.atleast_1d(bucket).astype(np.uint64) ^ salt
        mixed = (mixed * np.uint64(0xBF58476D1CE4E5B9)) ^ np.asarray(part).astype(np.uint64)
        mixed = mixed * np.uint64(0x94D049BB133111EB)
        return ((mixed >> np.uint64(33)) % np.uint64(self.shards)).astype(np.int64)


def usable_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows that can take part: finite, not zero, and as long as the longest."""
    vector = F.col(vector_col).cast("array<double>")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    return rows.where(F.size("vector") == rows.agg(F.max(F.size("vector"))).scalar())


def _norm(column: str = "vector"):
    return F.sqrt(F.aggregate(column, F.lit(0.0), lambda total, x: total + x * x))


def build_tables(
    vectors: DataFrame, k: int, *, recall: float = 0.96, tables: int = 2, rows_per_bucket: int = 200, seed: int = 5
) -> Tables | None:
    """Draw the hash tables for all of ``vectors``; None if there are none.

    How near the ``k``-th neighbour of a query lies is estimated from at most
    ``SAMPLE_ROWS`` vectors. The number of directions grows with the logarithm
    of the number of vectors, so that buckets keep their size.
    """
    n, longest = vectors.agg(F.count("*"), F.max(_norm())).first()
    if not n:
        return None
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    rows = np.array([r["vector"] for r in sample])
    queries = rows[:SAMPLE_QUERIES] / np.linalg.norm(rows[:SAMPLE_QUERIES], axis=1)[:, None]
    near = np.sort(queries @ rows.T / longest, axis=1)
    rank = min(len(rows), 1 + max(1, math.ceil(k * len(rows) / n)))
    closeness = float(np.clip(near[:, -rank].mean(), 0, 0.999))
    directions = max(2, math.ceil(math.log(max(2, n / rows_per_bucket)) / math.log(4)))
    rng = np.random.default_rng(seed)
    return Tables(
        rng.normal(size=(tables, directions, rows.shape[1] + 1)),
        rng.random((tables, directions)),
        float(longest),
        closeness,
        1 - (1 - recall) ** (1 / tables),
        max(1, math.ceil(2 * n * tables / SHARD_ROWS)),
    )


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows to keep: of equal vectors, one for each of the ``most`` smallest ids; ties never reach the others."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, group = np.unique(whole, return_inverse=True)
    order = np.lexsort([ids, group])
    order = order[np.append(True, (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0))]
    begins = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
    nth = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return np.sort(order[nth < most])


def _best(
    query_ids: np.ndarray, queries: np.ndarray, visits: list[set[int]], ids: np.ndarray, vectors: np.ndarray,
    buckets: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of each query among the buckets that it visits, with exact scores."""
    scores = np.full((len(queries), len(ids)), -np.inf)
    edges = np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(buckets))
    for a, b in zip(edges, edges[1:]):
        bucket = int(buckets[a])
        visiting = np.flatnonzero([bucket in v for v in visits])
        scores[visiting, a:b] = queries[visiting] @ vectors[a:b].T
    scores[query_ids[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # Products of whole blocks may round differently from row to row; near ties are settled below.
    row, column = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (scores > -np.inf))
    exact = np.einsum("ij,ij->i", queries[row], vectors[column])
    order = np.lexsort([ids[column], -exact, row])
    row, column, exact = row[order], column[order], exact[order]
    begins = np.searchsorted(row, np.arange(len(queries)))
    kept = np.arange(len(row)) - begins[row] < k
    return query_ids[row[kept]], ids[column[kept]], exact[kept]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, *, recall: float = 0.96) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest found, by largest inner product.

    Both tables have ``(vec_id, vector)`` as from :func:`usable_vectors`. A
    query's own id is no candidate; ties go to the smaller id. Where fewer than
    ``k`` candidates exist, all of them are returned. Repeated rows count once.
    """
    tables = build_tables(vectors, k, recall=recall)
    if tables is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = tables.buckets(np.stack(batch["vector"].to_numpy()))
                for t in range(found.shape[1]):
                    yield pd.DataFrame({"table": t, "bucket": found[:, t], "vec_id": batch["vec_id"]})

    crowded = (
        vectors.mapInPandas(place, "table int, bucket long, vec_id long")
        .groupBy("table", "bucket")
        .count()
        .where(F.col("count") > SHARD_ROWS // 4)
        .collect()
    )
    tables.spread = {(r["table"], r["bucket"]): math.ceil(4 * r["count"] / SHARD_ROWS) for r in crowded}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy())
                kept = _first_copies(batch["vec_id"].to_numpy(), rows, len(batch))
                batch = batch.iloc[kept]
                found, ids = tables.buckets(rows[kept]), batch["vec_id"].to_numpy()
                for t in range(found.shape[1]):
                    wide = np.array([tables.spread.get((t, b), 1) for b in found[:, t].tolist()])
                    shard = tables.shard(t, found[:, t], (ids * 2654435761 >> 7) % wide)
                    yield pd.DataFrame(
                        {"shard": shard * len(tables.directions) + t, "bucket": found[:, t], "vec_id": ids, "vector": batch["vector"]}
                    )

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows = []
            projected = tables.project_queries(np.stack(batch["vector"].to_numpy()))
            for vec_id, vector, own in zip(batch["vec_id"], batch["vector"], projected):
                for t in range(len(own)):
                    by_shard: dict[int, list[int]] = {}
                    probes = tables.probes(own[t], t)
                    for bucket, shard in zip(probes.tolist(), tables.shard(t, probes, 0).tolist()):
                        by_shard.setdefault(shard, []).append(bucket)
                        for part in range(1, tables.spread.get((t, bucket), 1)):
                            by_shard.setdefault(int(tables.shard(t, bucket, part)[0]), []).append(bucket)
                    rows += [
                        (s * len(own) + t, vec_id, vector, np.array(b, "<i8").tobytes()) for s, b in by_shard.items()
                    ]
            yield pd.DataFrame(rows, columns=["shard", "vec_id", "vector", "buckets"])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("bucket", kind="stable")
            ids, vectors, buckets = held["vec_id"].to_numpy(), np.stack(held["vector"].to_numpy()), held["bucket"].to_numpy()
            kept = _first_copies(ids, vectors, k + 1)
            ids, vectors, buckets = ids[kept], vectors[kept], buckets[kept]
            for at in range(0, len(asked), 128):
                some = asked.iloc[at : at + 128]
                visits = [set(np.frombuffer(b, "<i8").tolist()) for b in some["buckets"]]
                query = np.stack(some["vector"].to_numpy())
                found.append(_best(some["vec_id"].to_numpy(), query, visits, ids, vectors, buckets, k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = queries.mapInPandas(visit, "shard long, vec_id long, vector array<double>, buckets binary").withColumn("block", block)
    held = vectors.mapInPandas(deal, "shard long, bucket long, vec_id long, vector array<double>").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    candidates = (
        asked.groupBy("shard", "block")
        .cogroup(held.groupBy("shard", "block"))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
