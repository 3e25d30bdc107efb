"""Language identification with a bit-sliced Bloom filter over character n-grams.

One Bloom filter serves all languages: each of its rows holds a bit mask with
one bit per language. The AND of an n-gram's rows is the set of all languages
that (probably) contain it. A text's n-grams are counted per language, each
count is corrected for the filter's false positives, and the largest decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
ROW_BITS = 20
_ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_CHARACTER_MULTIPLIERS = np.array([0x27D4EB2F, 0x165667B1, 0xD3A2646D, 0xFD7046C5], dtype=np.uint32)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool)


def text_grams(text: str) -> tuple[np.ndarray, bool]:
    """32-bit hashes of the text's lower-case 4-grams, and whether it has a letter at all.

    Everything but letters counts as a gap; n-grams may touch a gap at either
    end but have two letters in the middle.
    """
    codes = np.frombuffer(f"\0{text.lower()}\0\0".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0)
    n = len(codes) - 3
    mixed = np.zeros(n, np.uint32)
    for i, by in enumerate(_CHARACTER_MULTIPLIERS):
        mixed = (mixed ^ codes[i : i + n]) * by
        mixed ^= mixed >> np.uint32(15)
    return mixed[letter[1 : n + 1] & letter[2 : n + 2]], bool(letter.any())


@dataclass
class LanguageFilter:
    """Languages, and one byte of language bits per filter row and eight languages."""

    languages: list[str]
    rows: np.ndarray
    false_positive: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated number of the n-grams that each language contains."""
        found = np.full((len(grams), self.rows.shape[1]), 255, np.uint8)
        for by in _ROW_MULTIPLIERS:
            found &= self.rows[(grams * by) >> np.uint32(32 - ROW_BITS)]
        hits = np.concatenate([np.bincount(column, minlength=256) @ _BITS_OF for column in found.T])
        hits = hits[: len(self.languages)]
        return np.maximum(0, (hits - len(grams) * self.false_positive) / (1 - self.false_positive))


#: For each byte, which of its eight bits are set.
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fit_languages(documents: DataFrame, *, rows_per_language: int = 600, least_share: float = 1 / 300) -> LanguageFilter:
    """Build the filter from at most ``rows_per_language`` documents of each non-null ``lang``.

    Of several rows with one doc_id and language a single one counts.
    An n-gram belongs to a language if at least ``least_share`` of its documents
    hold it. Languages are listed by how many documents they had, then by name.
    """
    ranked = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang").distinct()
    # The documents with the smallest hashes are picked. Twice as many as needed are let through to
    # the ranking, by their share of all hashes, so that no task ranks a whole language.
    sizes = F.broadcast(ranked.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    near = ranked.join(sizes, "lang").where(place * F.col("n") <= 2 * rows_per_language + 100)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows_per_language)
    rows = documents.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "lang")), "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [np.unique(text_grams(text or "")[0]).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "grams": packed})

    by_language: dict[str, list[np.ndarray]] = {}
    extracted = rows.mapInPandas(extract, "doc_id long, lang string, grams binary")
    for row in extracted.groupBy("doc_id", "lang").agg(F.max("grams").alias("grams")).toLocalIterator():
        by_language.setdefault(row["lang"], []).append(np.frombuffer(row["grams"], np.uint32))
    languages = sorted(by_language, key=lambda name: (-len(by_language[name]), name))

    table = np.zeros((1 << ROW_BITS, max(1, -(-len(languages) // 8))), np.uint8)
    filled = np.zeros(len(languages))
    for i, name in enumerate(languages):
        grams, seen = np.unique(np.concatenate(by_language[name]), return_counts=True)
        grams = grams[seen >= least_share * len(by_language[name])]
        for by in _ROW_MULTIPLIERS:
            table[(grams * by) >> np.uint32(32 - ROW_BITS), i // 8] |= np.uint8(1 << i % 8)
        filled[i] = ((table[:, i // 8] >> (i % 8)) & 1).mean()
    return LanguageFilter(languages, table, filled ** len(_ROW_MULTIPLIERS))


def language_column(spark: SparkSession, known: LanguageFilter) -> Callable[[str], Column]:
    """Column function from a text column to a struct of ``lang_pred``, ``score`` and ``n_grams``.

    ``score`` (0 to 1) is the share of the text's ``n_grams`` n-grams that the
    language explains. A null text, or one without letters, is ``und`` with score 0, as
    is everything if no language is known. Equal counts go to the language
    listed first.
    """
    shared = spark.sparkContext.broadcast(known)

    def decide(text: str | None, model: LanguageFilter) -> tuple[str, float, int]:
        grams, has_letter = text_grams(text or "")
        if not has_letter or not model.languages:
            return UNDETERMINED, 0.0, len(grams)
        counts = model.counts(grams)
        best = int(counts.argmax())
        return model.languages[best], min(1.0, float(counts[best]) / max(1, len(grams))), len(grams)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [decide(text, shared.value) for text in batch]
            yield pd.DataFrame({name: [f[i] for f in found] for i, name in enumerate(("lang_pred", "score", "n_grams"))})

    return F.pandas_udf(identify, "lang_pred string, score double, n_grams long")


def identify_languages(documents: DataFrame, known: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row; see :func:`language_column`."""
    found = language_column(documents.sparkSession, known)("text")
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.lang_pred", "found.score")
