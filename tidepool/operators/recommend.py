"""Matrix factorisation by alternating least squares (MLlib) and exact top-k scoring.

Training and pair scoring are MLlib's ``ALS`` and ``ALSModel``. Top-k
recommendation scores every user against every item, block by block, and
breaks ties by the smaller item id, which MLlib's own top-k does not.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

# Ship this module's code to Python workers with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Factorisation settings of the play-count model: 10 factors, 10 sweeps,
# regularisation 0.9, seed 42, explicit feedback.
RANK = 10
MAX_ITER = 10
REG_PARAM = 0.9
SEED = 42

# Users and items per block in top-k scoring; a pair of blocks needs 8 bytes a score, twice over.
BLOCK_ROWS = 2048


def fit_als(
    ratings: DataFrame, *, user: str = "user", item: str = "item", rating: str = "rating", blocks: int | None = None
) -> ALSModel:
    """Fit an explicit-feedback ALS model; unseen ids get no prediction (cold-start rows are dropped)."""
    spark = ratings.sparkSession
    checkpoint_root(spark)
    n_blocks = blocks or max(1, spark.sparkContext.defaultParallelism)
    als = ALS(
        rank=RANK,
        maxIter=MAX_ITER,
        regParam=REG_PARAM,
        seed=SEED,
        implicitPrefs=False,
        userCol=user,
        itemCol=item,
        ratingCol=rating,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        coldStartStrategy="drop",
        checkpointInterval=5,
    )
    return als.fit(ratings)


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor tables as rows: side ('user' or 'item'), id, features (array<double>)."""
    feats = F.transform("features", lambda x: x.cast("double"))
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id"), feats.alias("features"))
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id"), feats.alias("features"))
    return users.unionByName(items)


def _blocks(factors: DataFrame, side: str, n_blocks: int) -> DataFrame:
    """Factor rows in ``n_blocks`` blocks, each one row: its number, ids in order, and factors as one flat array."""
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias(f"{side}_block")
    rows = F.array_sort(F.collect_list(F.struct("id", "features"))).alias("__rows")
    return factors.groupBy(block).agg(rows).select(
        f"{side}_block", F.col("__rows.id").alias(f"{side}_ids"), F.flatten("__rows.features").alias(f"{side}_factors")
    )


def _best_of_blocks(k: int):
    def score(users: np.ndarray, items: np.ndarray) -> np.ndarray:
        # Added up factor by factor, so that equal factors give equal scores in every block.
        total = np.zeros((len(users), len(items)))
        for u, i in zip(users.T, items.T):
            total += np.outer(u, i)
        return total

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for pair in pairs.itertuples(index=False):
                users = np.asarray(pair.user_factors, dtype=np.float64).reshape(len(pair.user_ids), -1)
                items = np.asarray(pair.item_factors, dtype=np.float64).reshape(len(pair.item_ids), -1)
                scores = score(users, items)
                kth = min(k, len(items))
                least = -np.partition(-scores, kth - 1, axis=1)[:, kth - 1]
                user, item = np.nonzero(scores >= least[:, None])
                found = scores[user, item]
                order = np.lexsort((item, -found, user))  # items lie in order of id
                user, item, found = user[order], item[order], found[order]
                place = np.arange(len(user)) - np.searchsorted(user, user)
                kept = place < k
                yield pd.DataFrame(
                    {
                        "user": np.asarray(pair.user_ids)[user[kept]],
                        "item": np.asarray(pair.item_ids)[item[kept]],
                        "score": found[kept],
                    }
                )

    return run


def recommend_top_k(model: ALSModel, k: int = 10, *, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top ``k`` items per user by predicted score, ties by smaller item id: user, rank, item, score.

    Users and items are cut into blocks of about ``block_rows``. Each pair of
    blocks is scored on its own and keeps the ``k`` best items of each of its
    users; what the pairs kept is then merged per user. Memory depends on the
    block size only.
    """
    n_users, n_items = (max(1, -(-side.count() // block_rows)) for side in (model.userFactors, model.itemFactors))
    every_item_block = F.explode(F.sequence(F.lit(0), F.lit(n_items - 1))).alias("item_block")
    users = _blocks(model.userFactors, "user", n_users).select("user_ids", "user_factors", every_item_block)
    pairs = users.join(_blocks(model.itemFactors, "item", n_items), "item_block")
    tasks = min(n_users * n_items, 4 * model.userFactors.sparkSession.sparkContext.defaultParallelism)
    best = pairs.repartition(tasks).select("user_ids", "user_factors", "item_ids", "item_factors").mapInPandas(
        _best_of_blocks(k), schema="user int, item int, score double"
    )
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("user", "rank", "item", "score")
