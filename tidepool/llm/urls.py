"""URL verdicts: explicit host and path rules first, gradient-boosted trees on lexical features for the rest.

Everything is column expressions and the built-in tree learner. URLs that a
rule decides are the labelled examples that the trees learn from.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_dir

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}{self.path}"


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], get) -> Column:
    """``get(rule)`` of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(get(rule))).otherwise(chosen)
    return chosen


def _host_suffix(host: Column) -> Column:
    """Last two labels of the host."""
    return F.substring_index(host, ".", -2)


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character distribution; 0 for an empty text."""
    size = F.char_length(text)
    distinct = F.array_distinct(F.split(text, ""))

    def add(total: Column, character: Column) -> Column:
        share = (size - F.char_length(F.replace(text, character, F.lit("")))) / size
        return total + F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return F.when(size > 0, F.aggregate(distinct, F.lit(0.0), add)).otherwise(0.0)


FEATURES = (
    "f_length", "f_host_length", "f_path_length", "f_depth", "f_labels", "f_digits", "f_hyphens", "f_entropy",
    "f_parameters", "f_fragment", "f_secure", "f_suffix",
)


def lexical_features(urls: DataFrame, suffix_rates: Column) -> DataFrame:
    """Add the feature columns to rows with ``url``, ``host`` and ``path``; a null url counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = F.col("host"), F.col("path")

    def count(text: Column, pattern: str) -> Column:
        return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))

    values = (
        F.char_length(url), F.char_length(host), F.char_length(path), count(path, "/"), count(host, r"\."),
        count(url, "[0-9]") / F.greatest(F.lit(1), F.char_length(url)), count(host, "-"), _entropy(url),
        count(url, "="), url.contains("#").cast("int"), url.startswith("https").cast("int"),
        F.coalesce(suffix_rates, F.lit(0.5)),
    )
    return urls.withColumns({name: value.cast("double") for name, value in zip(FEATURES, values)})


@dataclass
class UrlModel:
    """Trees, and a table with the block ``rate`` of each host ``suffix``; without trees, one verdict for all."""

    trees: GBTClassificationModel | None
    rates: DataFrame
    usual: str

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add the feature columns; suffixes without a rate count as undecided."""
        rated = urls.withColumn("suffix", _host_suffix(F.col("host"))).join(self.rates, "suffix", "left")
        return lexical_features(rated, F.col("rate")).drop("suffix", "rate")


def suffix_rates(rated: DataFrame) -> DataFrame:
    """Share of blocked rows of each host suffix, drawn towards one half, the more so the rarer the suffix.

    Covers every row of ``rated(host, label)`` and every suffix. The result is
    written, so that its size is known when it is joined to the pages.
    """
    folder = work_dir(rated.sparkSession, "suffix-rates")
    counted = rated.groupBy(_host_suffix(F.col("host")).alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    counted.withColumn("rate", (F.col("blocked") + 1) / (F.col("n") + 2)).write.parquet(folder)
    return rated.sparkSession.read.schema("suffix string, n long, blocked double, rate double").parquet(folder)


def fit_url_model(urls: DataFrame, rules: Sequence[Rule], *, max_rows: int = 20_000, trees: int = 12) -> UrlModel:
    """Learn from the URLs that a rule decides: suffix rates from all of them, trees from ``max_rows``.

    The rows for the trees are distinct and picked by a hash of the URL.
    """
    rated = (
        urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("verdict", matching_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict))
        .where(F.col("verdict").isNotNull())
        .withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    )
    rates = suffix_rates(rated)
    n, blocked = rates.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    model = UrlModel(None, rates.select("suffix", "rate"), BLOCK if 2 * blocked > n else ALLOW)
    if 0 < blocked < n:
        sample = rated.distinct().orderBy(F.xxhash64("url"), "url").limit(max_rows)
        rows = model.with_features(sample).select("label", *FEATURES).coalesce(4).persist()
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        model.trees = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(vectors.select("label", "features"))
        rows.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_score)`` of every row of ``pages(page_id, url)``.

    ``rule`` names the longest rule that fits, else it is null and the trees
    give the verdict. A null url, or one without ``://``, has an empty host and
    path and is left to the trees. ``block_score`` is the trees' estimate for
    every row (null if there was nothing to learn from).
    """
    url = F.col("url")
    rows = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    host, path = F.col("host"), F.col("path")
    rows = rows.withColumns(
        {
            "rule": matching_rule(host, path, rules, lambda r: r.name),
            "ruled": matching_rule(host, path, rules, lambda r: r.verdict),
        }
    )
    if model.trees is None:
        rows = rows.withColumn("block_score", F.lit(None).cast("double"))
        judged = F.lit(model.usual)
    else:
        rows = model.with_features(rows)
        rows = model.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
        rows = rows.withColumn("block_score", vector_to_array("probability")[1])
        judged = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "block_score")
