"""Post feed: JSON posts parsed with an explicit schema, counted per user location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.windows import window_counts
from tidepool.session import work_dir
from tidepool.sources.feeds import deliveries, read_feed
from tidepool.sources.upsert import quarantine

# The fields of a post that the jobs read; everything else in the body is ignored.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("location", T.StringType()),
                ]
            ),
        ),
    ]
)

UNKNOWN = "unknown"


def parse_object(body: Column | str, schema: T.StructType) -> Column:
    """The fields of ``schema`` of a text that is one valid JSON object, else null.

    The parser stops once it has what it looks for. So the text is read as the
    first of two elements of an array: anything before or after its object, or
    wrong inside it, keeps the second from being read as what it is.
    """
    body = F.col(body) if isinstance(body, str) else body
    marked = T.StructType([*schema.fields, T.StructField("__end", T.BooleanType())])
    listed = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"__end":true}]')),
        T.ArrayType(marked),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    first, second = F.get(listed, 0), F.get(listed, 1)
    return F.when((F.size(listed) == 2) & second["__end"], first)


def parse_posts(raw: DataFrame, body: str = "body") -> DataFrame:
    """Parse JSON bodies. Adds ``valid`` (the body is one JSON object), ``post_id``, ``user_id``, ``location``.

    ``location`` is ``user.location`` exactly as given when it is a string, and
    ``unknown`` when the user or the location is absent or JSON null. An id that
    is absent or not an integer is null.
    """
    post = parse_object(body, POST_SCHEMA)
    return raw.select(
        "*",
        post.isNotNull().alias("valid"),
        post["id"].alias("post_id"),
        post["user"]["id"].alias("user_id"),
        F.coalesce(post["user"]["location"], F.lit(UNKNOWN)).alias("location"),
    )


# Text fields are read as variants, which remember whether a value was a string.
_ID = T.StructType([T.StructField("id", T.LongType())])
POST_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", _ID),
        *[T.StructField(name, T.VariantType()) for name in ("created_at", "lang", "text")],
        T.StructField("delete", T.StructType([T.StructField("status", _ID)])),
    ]
)

# A creation time such as 'Thu Mar 19 11:24:25 +0000 2026'.
_CREATED_AT = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"


def _string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_post_events(raw: DataFrame, body: str = "body") -> DataFrame:
    """What each JSON body says: adds ``valid``, ``deleted_id`` and the fields of a post.

    An object with an integer at ``delete.status.id`` is a notice that this post is
    deleted. Any other object with an integer ``id`` is a post: ``post_id``, ``user_id``,
    ``created_at``, ``lang`` and ``text``, each null if absent or of another type.
    """
    event = parse_object(body, POST_EVENT_SCHEMA)
    rows = raw.select("*", event.alias("__event"))
    event = F.col("__event")
    deleted = event["delete"]["status"]["id"]
    created = _string(event["created_at"])
    # The name of the day says nothing that the date doesn't.
    instant = F.try_to_timestamp(F.substring(created, 5, 26), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return rows.select(
        *raw.columns,
        event.isNotNull().alias("valid"),
        deleted.alias("deleted_id"),
        F.when(deleted.isNull(), event["id"]).alias("post_id"),
        event["user"]["id"].alias("user_id"),
        F.when(created.rlike(_CREATED_AT), instant).alias("created_at"),
        _string(event["lang"]).alias("lang"),
        _string(event["text"]).alias("text"),
    )


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_posts(read_feed(spark, data_dir, "post_feed"))


POST_COLUMNS = ["seq", "arrived_at", "post_id", "user_id", "location"]


def post_json_parse(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid posts: seq, arrived_at, post_id, user_id, location (or the requested ``columns``).

    Bodies are parsed before replays are dropped, so the deduplication shuffle
    carries the few parsed columns instead of whole JSON bodies.
    """
    wanted = ["seq", *[c for c in (columns or POST_COLUMNS) if c != "seq"]]
    return deliveries(_posts(spark, data_dir).where("valid").select(*wanted))


def post_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Quarantine of bodies that are not one valid JSON object."""
    rejected = deliveries(_posts(spark, data_dir).where(~F.col("valid")).select("seq", "body"))
    return quarantine(rejected, table_path or work_dir(spark, "post_rejects"))


def post_location_counts(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Posts per location per 10-second arrival window."""
    posts = post_json_parse(spark, data_dir, ["arrived_at", "location"])
    return window_counts(posts, "arrived_at", size, keys=["location"], name="posts")


def post_location_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting users per location (HyperLogLog++ sketches merged across tasks).

    Replayed posts cannot add a user, so no deduplication shuffle is needed.
    """
    return (
        _posts(spark, data_dir)
        .where(F.col("valid") & F.col("user_id").isNotNull())
        .groupBy("location")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))
    )


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
VALID_POSTS_CTE = """
WITH d AS (SELECT DISTINCT ON (seq) seq, arrived_at, body FROM post_feed),
v AS (SELECT seq, arrived_at, TRY_CAST(body AS JSON) AS j FROM d),
p AS (
  SELECT seq, arrived_at,
    TRY_CAST(CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.id') END AS BIGINT) AS post_id,
    TRY_CAST(CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.user.id') END AS BIGINT) AS user_id,
    coalesce(json_extract_string(j, '$.user.location'), 'unknown') AS location
  FROM v WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
"""

POST_JSON_PARSE_SQL = VALID_POSTS_CTE + "SELECT * FROM p"

POST_LOCATION_COUNTS_SQL = VALID_POSTS_CTE + """
SELECT location, make_timestamp(epoch_us(arrived_at) // 10000000 * 10000000) AS window_start,
  make_timestamp(epoch_us(arrived_at) // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS posts
FROM p GROUP BY ALL
"""

LIVE_POSTS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, TRY_CAST(body AS JSON) AS j FROM post_feed),
e AS (
  SELECT seq, j,
    TRY_CAST(CASE WHEN json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
      THEN json_extract_string(j, '$.delete.status.id') END AS BIGINT) AS deleted_id,
    TRY_CAST(CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.id') END AS BIGINT) AS post_id
  FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
latest AS (
  SELECT post_id, max(seq) AS seq, arg_max(j, seq) AS j FROM e WHERE deleted_id IS NULL AND post_id IS NOT NULL
    AND post_id NOT IN (SELECT deleted_id FROM e WHERE deleted_id IS NOT NULL)
  GROUP BY post_id
)
SELECT post_id, seq,
  TRY_CAST(CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.user.id') END AS BIGINT) AS user_id,
  try_strptime(CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') END, '%a %b %d %H:%M:%S %z %Y') AS created_at,
  CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
  CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text
FROM latest
"""
