"""Play-count feed: strict rating parsing, ALS training, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import BASE10_INT, DECIMAL_NUMBER, first_failure, matches
from tidepool.operators.recommend import factor_table, fit_als, recommend_top_k
from tidepool.operators.similar import most_similar
from tidepool.session import work_dir
from tidepool.sources.feeds import read_feed
from tidepool.sources.upsert import quarantine


class InvalidLine(ValueError):
    """A line failed strict validation."""


def _int32(piece):
    return F.when(matches(piece, BASE10_INT), piece.try_cast("int"))


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Split on single spaces; valid lines have exactly three fields: user, item (int32) and a finite count.

    Adds user, item, rating (double) and reason (null when valid).
    """
    parts = F.split(F.col("line"), " ", -1)
    user = _int32(F.get(parts, 0))
    item = _int32(F.get(parts, 1))
    count = F.get(parts, 2)
    rating = F.when(matches(count, DECIMAL_NUMBER), count.try_cast("double"))
    reason = first_failure(
        [
            ("fields", F.size(parts) != 3),
            ("bad_user", user.isNull()),
            ("bad_item", item.isNull()),
            ("bad_count", rating.isNull() | F.isnan(rating) | (F.abs(rating) == float("inf"))),
        ]
    )
    return lines.select("line_id", "line", user.alias("user"), item.alias("item"), rating.alias("rating"), reason.alias("reason"))


def play_parse(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Valid plays: line_id, user, item, rating. Repeated pairs stay separate ratings.

    With ``strict`` the job fails on the first invalid line (checked when the
    result is computed); by default invalid lines go to :func:`play_rejects`.
    """
    parsed = parse_play_lines(read_feed(spark, data_dir, "play_log"))
    if strict:
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("invalid play line: "), F.col("line")))),
        )
    return parsed.where(F.col("reason").isNull()).select("line_id", "user", "item", "rating")


def play_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Quarantine of play lines that fail validation."""
    parsed = parse_play_lines(read_feed(spark, data_dir, "play_log"))
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return quarantine(rejected, table_path or work_dir(spark, "play_rejects"), ["line_id"])


def parse_pair_requests(lines: DataFrame) -> DataFrame:
    """Requests ``user item``: exactly two int32 fields. Adds user, item, valid."""
    parts = F.split(F.col("line"), " ", -1)
    user = _int32(F.get(parts, 0))
    item = _int32(F.get(parts, 1))
    valid = (F.size(parts) == 2) & user.isNotNull() & item.isNotNull()
    return lines.select("line_id", "line", user.alias("user"), item.alias("item"), valid.alias("valid"))


def play_als_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the factor model on valid plays and save both factor tables; returns side, id, features."""
    model = fit_als(play_parse(spark, data_dir))
    factors = factor_table(model)
    path = model_dir or work_dir(spark, "play_factors")
    factors.write.mode("overwrite").partitionBy("side").parquet(path)
    return spark.read.parquet(path).select("side", "id", "features")


def play_als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on valid plays, then score the well-formed request pairs whose user and item were trained.

    Returns line_id, user, item, prediction.
    """
    model = fit_als(play_parse(spark, data_dir))
    requests = parse_pair_requests(read_feed(spark, data_dir, "pair_requests")).where("valid")
    scored = model.transform(requests.select("line_id", "user", "item"))
    return scored.select("line_id", "user", "item", F.col("prediction").cast("double").alias("prediction"))


def pair_request_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Quarantine of malformed request lines."""
    parsed = parse_pair_requests(read_feed(spark, data_dir, "pair_requests"))
    rejected = parsed.where(~F.col("valid")).select("line_id", "line")
    return quarantine(rejected, table_path or work_dir(spark, "pair_request_rejects"), ["line_id"])


def play_als_recommend_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ten items per trained user by predicted score (played items included); ties by item."""
    model = fit_als(play_parse(spark, data_dir))
    return recommend_top_k(model, k)


def play_als_holdout_rmse(spark: SparkSession, data_dir: str, holdout_every: int = 10) -> DataFrame:
    """Hold out plays whose line_id divides by ``holdout_every``, train on the rest, and score them.

    One row: scored, dropped (held-out plays with an unseen user or item), rmse
    and baseline_rmse (predicting the training mean).
    """
    plays = play_parse(spark, data_dir)
    held = F.col("line_id") % holdout_every == 0
    train, test = plays.where(~held), plays.where(held)
    model = fit_als(train)
    mean = train.agg(F.avg("rating")).scalar()
    scored = model.transform(test).withColumn("__err", F.col("prediction").cast("double") - F.col("rating"))
    scored_stats = scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(F.col("__err") * F.col("__err"))).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - mean) * (F.col("rating") - mean))).alias("baseline_rmse"),
    )
    total = test.agg(F.count(F.lit(1))).scalar()
    return scored_stats.select(
        "scored", (total - F.col("scored")).alias("dropped"), "rmse", "baseline_rmse"
    )


def play_similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each item the ``k`` items whose audiences overlap most with its own: 'who played this also played'.

    Columns: item, rank, similar_item, common_users, similarity (users of both over users of either).
    """
    found = most_similar(play_parse(spark, data_dir), member="user", group="item", k=k)
    return found.select(
        F.col("group").alias("item"), "rank", F.col("similar").alias("similar_item"),
        F.col("common").alias("common_users"), "similarity",
    )


# Reference SQL (DuckDB) over the raw feed, used by the tests.
PLAY_SIMILAR_ITEMS_SQL = r"""
WITH f AS (SELECT string_split(line, ' ') AS p FROM play_log),
v AS (
  SELECT DISTINCT TRY_CAST(p[1] AS INTEGER) AS u, TRY_CAST(p[2] AS INTEGER) AS i FROM f
  WHERE len(p) = 3 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
    AND regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(CAST(p[3] AS DOUBLE))
    AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
),
n AS (SELECT i, count(*) AS size FROM v GROUP BY i),
c AS (SELECT a.i, b.i AS other, count(*) AS common FROM v a JOIN v b ON a.u = b.u AND a.i <> b.i GROUP BY ALL),
s AS (
  SELECT c.i, other, common, common / (x.size + y.size - common) AS similarity
  FROM c JOIN n x ON x.i = c.i JOIN n y ON y.i = other
)
SELECT i AS item, CAST(row_number() OVER (PARTITION BY i ORDER BY similarity DESC, common DESC, other) AS INTEGER) AS rank,
  other AS similar_item, common AS common_users, similarity
FROM s QUALIFY rank <= 10
"""
