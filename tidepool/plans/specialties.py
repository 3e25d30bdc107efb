"""Specialty feed: people and their tab-separated specialty lists.

A line is ``person, spec1<TAB>spec2...``. Lists are exploded into tokens for
keyed counting, and each person's latest list is kept as a profile table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import field, split_fields, trim_ctl
from tidepool.operators.aggregates import running_count
from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from tidepool.operators.records import explode_tokens
from tidepool.operators.rules import association_rules
from tidepool.session import work_dir
from tidepool.sources.feeds import deliveries, read_feed
from tidepool.sources.upsert import KeyedTable, latest_per_key


#: Whether a split line is a profile: it names a person and has a list, if an empty one.
IS_PROFILE = "person != '' AND list IS NOT NULL"


def split_profiles(raw: DataFrame) -> DataFrame:
    """The trimmed person and list of each line (null if missing): seq, arrived_at, person, list."""
    parts = split_fields("line", ",")
    return raw.select(
        "seq",
        "arrived_at",
        trim_ctl(field(parts, 0)).alias("person"),
        trim_ctl(field(parts, 1)).alias("list"),
    )


def specialty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each delivery's list: seq, pos (0-based), token.

    Commas at the end of a line separate nothing, so ``Ann,`` has no list and gives
    no rows. A list of blanks, as in ``Ann, ``, is one empty token; inner empty pieces
    are empty tokens too; a pipe-separated list is one token.
    """
    return split_tokens(deliveries(read_feed(spark, data_dir, "specialty_log")))


def split_tokens(lines: DataFrame) -> DataFrame:
    """The tokens of raw lines, as :func:`specialty_tokens` gives them."""
    lists = split_profiles(lines.withColumn("line", F.regexp_replace("line", r",+\z", ""))).where(F.col("list").isNotNull())
    return explode_tokens(lists.select("seq", "list"), F.col("list")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "token"
    )


def specialty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with a weight of 1, ready for keyed counting."""
    return specialty_tokens(spark, data_dir).withColumn("weight", F.lit(1))


def specialty_running_count(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running count per token in (seq, pos) order; one output per token row.

    A hot token is spread over seq ranges by the distributed prefix scan.
    """
    tokens = specialty_tokens(spark, data_dir)
    return running_count(tokens, keys=["token"], order=["seq", "pos"], rows_per_bucket=rows_per_bucket).select(
        "seq", "pos", "token", "running_count"
    )


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid profile deliveries: person, specialties (trimmed, empties dropped, order kept), seq."""
    rows = split_profiles(deliveries(read_feed(spark, data_dir, "specialty_log"))).where(IS_PROFILE)
    items = F.filter(F.transform(F.split("list", "\t", -1), lambda x: trim_ctl(x)), lambda x: x != "")
    return rows.select("person", items.alias("specialties"), "seq")


def specialty_profile_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert every valid delivery into a profile table keyed by person (higher seq wins) and read it.

    Columns: person, specialties, seq.
    """
    path = table_path or work_dir(spark, "specialty_profiles")
    table = KeyedTable(spark, path, keys=["person"], order="seq", keep="latest")
    table.merge(profile_rows(spark, data_dir))
    return table.read()


def specialty_cooccurrence(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """People holding each unordered pair of distinct specialties in their latest profile.

    Pairs are generated per person from the sorted set of their specialties
    (a profile's list is short), then counted with partial aggregation.
    """
    profiles = latest_per_key(profile_rows(spark, data_dir), keys=["person"], order="seq")
    specs = F.array_sort(F.array_distinct("specialties"))
    pairs = F.flatten(
        F.transform(
            specs,
            lambda a, i: F.transform(F.slice(specs, i + 2, F.size(specs)), lambda b: F.struct(a.alias("spec_a"), b.alias("spec_b"))),
        )
    )
    return (
        profiles.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.spec_a").alias("spec_a"), F.col("p.spec_b").alias("spec_b"))
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def specialty_rules(spark: SparkSession, data_dir: str, min_support: str = "0.01", min_confidence: str = "0.3") -> DataFrame:
    """Which specialties go together: rules from a set of specialties to one more, over each person's latest profile.

    A rule is reported if at least ``min_support`` of all persons hold all its
    specialties, and at least ``min_confidence`` of those holding the antecedent
    hold the consequent. Columns: antecedent, consequent, persons, confidence, lift.
    """
    profiles = latest_per_key(profile_rows(spark, data_dir), keys=["person"], order="seq")
    return association_rules(profiles.select(F.array_distinct("specialties").alias("items")), Fraction(min_support), Fraction(min_confidence)).select(
        "antecedent", "consequent", F.col("together").alias("persons"), "confidence", "lift"
    )


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
SPECIALTY_SPLIT_CTE = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, line FROM specialty_log),
f AS (SELECT seq, string_split(line, ',') AS p FROM d),
s AS (
  SELECT seq,
    regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS person,
    CASE WHEN len(p) >= 2 THEN regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS list
  FROM f
)
"""

SPECIALTY_TOKENS_SQL = SPECIALTY_SPLIT_CTE.replace("string_split(line, ',')", "string_split(rtrim(line, ','), ',')") + r"""
, t AS (SELECT seq, string_split(list, chr(9)) AS pieces FROM s WHERE list IS NOT NULL)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos,
  regexp_replace(pieces[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
FROM t, range(1, len(pieces) + 1) AS r(i)
"""

SPECIALTY_RUNNING_COUNT_SQL = SPECIALTY_TOKENS_SQL.replace(
    "SELECT seq, CAST(i - 1", ", x AS (SELECT seq, CAST(i - 1"
).rstrip() + """)
SELECT seq, pos, token, count(*) OVER (PARTITION BY token ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM x
"""

SPECIALTY_PROFILE_SQL = SPECIALTY_SPLIT_CTE + r"""
, v AS (
  SELECT person, seq, list_filter(
      list_transform(string_split(list, chr(9)), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
      lambda x: x <> '') AS specialties
  FROM s WHERE person <> '' AND list IS NOT NULL
)
SELECT person, arg_max(specialties, seq) AS specialties, max(seq) AS seq FROM v GROUP BY person
"""

SPECIALTY_COOCCURRENCE_SQL = SPECIALTY_PROFILE_SQL.replace(
    "SELECT person, arg_max(specialties, seq)", ", prof AS (SELECT person, arg_max(specialties, seq)"
).rstrip() + """),
e AS (SELECT DISTINCT person, unnest(specialties) AS spec FROM prof)
SELECT a.spec AS spec_a, b.spec AS spec_b, count(*) AS persons
FROM e a JOIN e b ON a.person = b.person AND a.spec COLLATE "C" < b.spec COLLATE "C"
GROUP BY ALL
"""
