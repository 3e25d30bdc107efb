"""Which groups share the most members: exact overlaps of all pairs of groups.

Members of few groups (most users play few items) are expanded into pairs of
their groups, which are counted with a partial sum in every task. A member of
very many groups would give the square of that many pairs. Those members are
counted as matrix products instead: groups are dealt into blocks, and a task
takes two blocks, multiplies who is in which, adds the counts of the other members and
passes on only the best matches of each group.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import work_dir

# Ship this module's code to Python workers with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Members of more groups than this are counted by blocks.
MANY_GROUPS = 1024
#: Groups in a block.
BLOCK_GROUPS = 2048
# Members multiplied at once.
_CHUNK = 4096

_MATCHES = "a int, b int, common long, similarity double"


def _pair_counts(pairs: DataFrame) -> DataFrame:
    """Common members of each two groups ``a < b``, for members of few groups."""
    held = pairs.groupBy("member").agg(F.sort_array(F.collect_list("group")).alias("groups"))
    first = held.select("groups", F.posexplode("groups").alias("at", "a"))
    both = first.select("a", F.explode(F.slice("groups", F.col("at") + 2, F.size("groups"))).alias("b"))
    return both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))


def _best_in_blocks(k: int):
    """Matches within one pair of blocks, from the counts so far and from members of many groups."""

    def match(key: tuple, counted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        sized = held[held["size"].notna()].drop_duplicates("group").sort_values("group")
        left, right = (sized[sized["block"] == block] for block in key)
        rows, columns = left["group"].to_numpy(), right["group"].to_numpy()
        common = np.zeros((len(rows), len(columns)))
        for a, b in (("a", "b"), ("b", "a")):
            # Within one block a pair counts for both of its cells; across blocks it has only one.
            here = counted[counted["block_" + a].eq(key[0]) & counted["block_" + b].eq(key[1])]
            np.add.at(common, (np.searchsorted(rows, here[a]), np.searchsorted(columns, here[b])), here["common"])
        members = held[held["size"].isna()].sort_values("member")
        codes = np.unique(members["member"], return_inverse=True)[1]
        for start in range(0, codes.max(initial=-1) + 1, _CHUNK):
            part = members.iloc[slice(*np.searchsorted(codes, (start, start + _CHUNK)))]
            of = codes[slice(*np.searchsorted(codes, (start, start + _CHUNK)))] - start
            inside = []
            for block, groups in zip(key, (rows, columns)):
                own = (part["block"] == block).to_numpy()
                matrix = np.zeros((_CHUNK, len(groups)), np.float32)
                matrix[of[own], np.searchsorted(groups, part["group"].to_numpy()[own])] = 1
                inside.append(matrix)
            common += inside[0].T @ inside[1]
        sizes = left["size"].to_numpy()[:, None] + right["size"].to_numpy()[None, :]
        found = [_best_rows(rows, columns, common, sizes, k)]
        if key[0] != key[1]:
            found.append(_best_rows(columns, rows, common.T, sizes.T, k))
        return pd.concat(found)

    return match


def _best_rows(rows: np.ndarray, columns: np.ndarray, common: np.ndarray, sizes: np.ndarray, k: int) -> pd.DataFrame:
    found = []
    for row, group in enumerate(rows):
        shared = common[row]
        some = np.flatnonzero((shared > 0) & (columns != group))
        alike = shared[some] / (sizes[row, some] - shared[some])
        best = np.lexsort((columns[some], -shared[some], -alike))[:k]
        found.append((np.full(len(best), group), columns[some[best]], shared[some[best]], alike[best]))
    names = ("a", "b", "common", "similarity")
    table = pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))) if found else {name: [] for name in names})
    return table.astype({"a": np.int32, "b": np.int32, "common": np.int64, "similarity": float})


def most_similar(
    memberships: DataFrame, *, member: str, group: str, k: int, many_groups: int = MANY_GROUPS, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """For each group its ``k`` most similar ones: group, rank, similar, common, similarity.

    Similarity is the number of common members over the number of members of
    either (Jaccard). Ties go to more common members, then to the smaller group.
    Repeated memberships count once. Groups are 32-bit integers; those that share no member with another have no row.
    """
    spark = memberships.sparkSession
    folder = work_dir(spark, "memberships")
    memberships.select(F.col(member).alias("member"), F.col(group).alias("group")).dropna().distinct().write.parquet(folder)
    pairs = spark.read.parquet(folder)
    sizes = pairs.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    busy = pairs.groupBy("member").count().where(F.col("count") > many_groups).select("member")
    if busy.isEmpty():
        counted = _pair_counts(pairs)
        by = lambda name: sizes.select(F.col("group").alias(name), F.col("size").alias(f"size_{name}"))
        alike = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
        once = counted.join(by("a"), "a").join(by("b"), "b").select("a", "b", "common", alike.alias("similarity"))
        matches = once.unionByName(once.select(F.col("b").alias("a"), F.col("a").alias("b"), "common", "similarity"))
    else:
        blocks = -(-sizes.count() // block_groups)
        block = lambda name: F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")
        counted = _pair_counts(pairs.join(busy, "member", "left_anti")).select(
            "*", block("a").alias("block_a"), block("b").alias("block_b")
        )
        held = pairs.join(busy, "member").withColumn("size", F.lit(None).cast("long")).unionByName(
            sizes.withColumn("member", F.lit(None).cast(pairs.schema["member"].dataType))
        )
        held = held.withColumn("block", block("group")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        keys = lambda one, two: [F.least(one, two).alias("p"), F.greatest(one, two).alias("q")]
        matches = (
            counted.select("*", *keys("block_a", "block_b")).groupBy("p", "q")
            .cogroup(held.select("*", *keys("block", "other")).groupBy("p", "q"))
            .applyInPandas(_best_in_blocks(k), _MATCHES)
        )
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("common"), "b")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("group"), "rank", F.col("b").alias("similar"), "common", "similarity")
