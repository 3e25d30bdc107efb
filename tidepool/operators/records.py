"""Stateless record operators: filtering, cleaning, exploding, folding and routing.

All are column expressions or generators, so one implementation serves batch
and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import is_java_number, trim_ctl
from tidepool.functions.text import quote_regex


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_text(df: DataFrame, line: str = "line", min_length: int = 3) -> DataFrame:
    """Keep lines that are not numbers (after trimming) and whose untrimmed length exceeds ``min_length``.

    Length counts code points.
    """
    return df.where(~is_java_number(line) & (F.length(line) > min_length))


def normalize_text(c: Column | str) -> Column:
    """Trim characters at or below U+0020 and lower-case character by character.

    Two capitals whose lower case depends on their place, or is two characters
    long, in whole-string rules are mapped first: sigma, and I with a dot.
    """
    return F.lower(F.translate(trim_ctl(c), "\u03a3\u0130", "\u03c3i"))


def explode_tokens(
    df: DataFrame, text: Column, delimiter: str = "\t", *, pos: str = "pos", token: str = "token"
) -> DataFrame:
    """One row per delimited token of ``text`` with its 0-based position, each token trimmed.

    Trailing empty pieces are dropped, so that a text of delimiters alone gives
    no token; inner empty pieces stay as empty tokens. An empty text is one
    empty token. A null text gives no rows.
    """
    stripped = F.regexp_replace(text, quote_regex(delimiter) + r"+\z", "")
    pieces = F.when((stripped == "") & (text != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, quote_regex(delimiter), -1)
    )
    exploded = df.select("*", F.posexplode(pieces).alias(pos, "__piece"))
    return exploded.withColumn(token, trim_ctl("__piece")).drop("__piece")


def numbers_of(line: Column | str, pattern: str) -> Column:
    """Space-separated pieces of ``line`` (trailing spaces removed) as doubles, or null if any piece fails ``pattern``."""
    pieces = F.split(F.regexp_replace(_col(line), r" +\z", ""), " ", -1)
    all_ok = F.forall(pieces, lambda p: p.rlike(pattern))
    return F.when(all_ok, F.transform(pieces, lambda p: p.cast("double")))


def row_sum(nums: Column, initial: float = 0.0) -> Column:
    """Left-to-right double sum of an array (overflow gives infinity)."""
    return F.aggregate(nums, F.lit(initial).cast("double"), lambda acc, x: acc + x)


def row_product(nums: Column, initial: float = 1.0) -> Column:
    """Left-to-right double product of an array; ``initial=0.0`` reproduces a zero-seeded fold."""
    return F.aggregate(nums, F.lit(initial).cast("double"), lambda acc, x: acc * x)


def split_routes(df: DataFrame, routes: Mapping[str, Column], default: str, *, name: str = "route") -> DataFrame:
    """Tag each row with the first route whose condition holds, else ``default``."""
    expr = F.lit(default)
    for route, cond in reversed(list(routes.items())):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(route)).otherwise(expr)
    return df.withColumn(name, expr)


def select_route(df: DataFrame, route: str, *, name: str = "route") -> DataFrame:
    """Rows tagged with ``route`` by :func:`split_routes`."""
    return df.where(F.col(name) == route)
