"""Benchmark decontamination: training text that repeats passages of test items.

Every ``window`` consecutive words of a test item are one n-gram; an item with
fewer words is one n-gram as a whole. The hashes of all n-grams are broadcast
and every run of words of every document is looked up among them, which leaves
a handful of rows. Those are compared word by word with the n-grams
themselves, so that a chance hit of the hash counts for nothing.

All of it is built-in SQL functions. Documents are never shuffled for the
search: what leaves a scan task are hits, reduced per text, so that copies of a
contaminated text meet as one row a task.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_dir

# Words are ASCII letters and digits and everything beyond ASCII. Java matches such a list of
# ranges five times as fast as a list of what is excluded.
_IN_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
WORD = f"[{_IN_WORD}]+"
#: Most hashes broadcast at once; a larger set of test items is searched for in blocks of this size.
MAX_BROADCAST = 5_000_000
# Finest division of the n-grams into blocks.
_PARTS = 1 << 20

_FOUND = ("n_words", "hit_words", "item_ids")


def _words(text: str) -> Column:
    # Lower-casing everything is the same where all is ASCII, and several times as fast.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _ngrams(rows: DataFrame, lengths: Column) -> DataFrame:
    """A row for each run of words, with its ``start``, ``length`` and ``hash``; ``rows`` have ``words``.

    The outer forms of explode keep the optimizer from splitting each text a
    second time to see whether it has words at all.
    """
    last = F.size("words") - F.col("length")
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    placed = rows.withColumn("length", F.explode_outer(lengths)).withColumn("start", F.explode_outer(starts))
    return placed.where("start IS NOT NULL").withColumn("hash", F.xxhash64(_run()))


def _run() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def item_ngrams(items: DataFrame, window: int) -> DataFrame:
    """The distinct n-grams of test items: hash, length, ngram (its words) and the ids of the items that hold it."""
    words = items.select("item_id", _words("text").alias("words"))
    runs = _ngrams(words, F.array(F.greatest(F.lit(1), F.least(F.lit(window), F.size("words")))))
    return runs.groupBy("hash", "length", _run().alias("ngram")).agg(F.collect_set("item_id").alias("item_ids"))


def find_overlaps(documents: DataFrame, items: DataFrame, window: int = 10, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """All rows of ``documents`` with the words that they share with test items.

    Adds ``n_words``; ``hit_words``, the places (from 0, ascending) of the words
    that lie in any occurrence of an n-gram; and ``item_ids``, the items whose
    n-grams occur. Columns that already have these names are replaced.

    ``documents`` need a ``text``, ``items`` an ``item_id`` and a ``text``. A null
    or empty text has no words, so it neither hits nor is hit. Rows that repeat
    each get their own result; an item without an id marks words, but isn't
    listed. Without documents or items the result is empty or free of hits.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "item-ngrams")
    item_ngrams(items, window).withColumn("part", F.pmod("hash", F.lit(_PARTS))).write.parquet(folder)
    ids = dict(items.dtypes)["item_id"]
    ngrams = spark.read.schema(f"hash long, length int, ngram array<string>, item_ids array<{ids}>, part long").parquet(folder)
    size = ngrams.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("length")).alias("lengths")).first()

    texts = documents.select(F.md5(F.col("text").cast("binary")).alias("text_key"), _words("text").alias("words"))
    runs = _ngrams(texts, F.lit(size["lengths"] or [window]))
    blocks = max(1, -(-size["n"] // max_broadcast))
    hashes = [ngrams.where(F.col("part") % blocks == block).select("hash") for block in range(blocks)]
    candidates = reduce(DataFrame.unionByName, [runs.join(F.broadcast(h), "hash", "left_semi") for h in hashes])
    run = candidates.select("text_key", "start", "hash", _run().alias("run"))
    # The null-safe comparison keeps the optimizer from cutting out every run once more to see whether it is null.
    hits = (
        run.join(ngrams, (run["hash"] == ngrams["hash"]) & F.col("run").eqNullSafe(F.col("ngram")))
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", F.size("ngram").alias("length"))).alias("runs"), F.collect_set("item_ids").alias("held_by"))
    )
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1)))
    found = hits.select(
        "text_key",
        F.sort_array(F.array_distinct(covered)).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten("held_by"))).alias("item_ids"),
    )
    keyed = documents.drop(*_FOUND).withColumn("n_words", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)))
    none = F.array()
    return (
        keyed.withColumn("__text_key", F.md5(F.col("text").cast("binary")))
        .join(found.withColumnRenamed("text_key", "__text_key"), "__text_key", "left")
        .drop("__text_key")
        .withColumns({name: F.coalesce(name, none.cast(found.schema[name].dataType)) for name in _FOUND[1:]})
    )


def remove_documents(found: DataFrame) -> DataFrame:
    """The documents that share nothing with a test item; ``found`` comes from :func:`find_overlaps`."""
    return found.where(F.size("hit_words") == 0).drop(*_FOUND)


def remove_spans(found: DataFrame) -> DataFrame:
    """All documents, without the words that they share with test items and what separates those from the next word."""
    # One piece for each word, with what follows it; what comes before the first word always stays.
    pieces = F.regexp_extract_all("text", F.lit(f"{WORD}[^{_IN_WORD}]*"), F.lit(0))
    head = F.regexp_extract("text", f"^[^{_IN_WORD}]*", 0)
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_words") - 1), "hit_words")
    rest = F.concat(head, F.array_join(F.transform(kept, lambda i: F.get(pieces, i)), ""))
    return found.withColumn("text", F.when(F.size("hit_words") > 0, rest).otherwise(F.col("text"))).drop(*_FOUND)
