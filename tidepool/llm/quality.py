"""Quality scores from hashed word n-grams and logistic regression trained with FTRL-proximal updates.

Words and runs of marks are both terms, so that symbol noise, shouting and
stray separators show up as terms and pairs of terms of their own. Follow-the-
regularised-leader updates keep most weights at exactly zero; a score is the
sparse dot product of a text's n-grams with the remaining ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.labelled import gather_features, labelled_rows
from tidepool.llm.terms import WORDS_AND_MARKS, WordHashes, ngram_buckets

BITS = 20
#: The last weight belongs to a term that every text has.
_BIAS = 1 << BITS


def text_ngrams(text: str, hashes: WordHashes, longest: int = 2) -> np.ndarray:
    """Distinct hashed n-grams of the text's words and runs of marks, case kept."""
    return ngram_buckets(hashes.of(WORDS_AND_MARKS.findall(text)), longest, BITS)


def fit_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    *,
    counts: np.ndarray | None = None,
    epochs: int = 4,
    alpha: float = 0.2,
    beta: float = 1.0,
    l1: float = 2.0,
    l2: float = 1.0,
    seed: int = 11,
) -> np.ndarray:
    """Weights after ``epochs`` passes of per-row FTRL-proximal updates (McMahan et al., 2013).

    Each n-gram a row has counts once. ``counts`` says how often each row occurs
    (default: once); its weight grows with the logarithm, so that one row that is
    repeated without end does not outweigh all others. With no rows every weight is
    zero and scores are one half.
    """
    z, n = np.zeros(_BIAS + 1), np.zeros(_BIAS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    times = np.ones(len(rows)) if counts is None else np.log2(1 + counts)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = np.append(rows[i], _BIAS)
            w = weights(at)
            g = times[i] * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i])
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(_BIAS + 1)).astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, *, max_rows: int = 20_000) -> np.ndarray:
    """Fit on at most ``max_rows`` of the documents labelled in ``labels(doc_id, quality)``."""
    hashes = WordHashes()
    rows, marks = gather_features(
        labelled_rows(documents, labels, "quality", max_rows), lambda text: text_ngrams(text, hashes)
    )
    return fit_ftrl(rows, marks)


def quality_column(spark: SparkSession, weights: np.ndarray) -> Callable[[str], Column]:
    """Column function from a text column to the estimated probability (0 to 1) that the text is good.

    A null or empty text has no n-grams and gets the model's base rate.
    """
    shared = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, w = WordHashes(), shared.value
        for batch in batches:
            logits = np.array(
                [w[_BIAS] + w[text_ngrams(text or "", hashes)].sum(dtype=np.float64) for text in batch], dtype=float
            )
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return F.pandas_udf(score, "double")


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` of every row; see :func:`quality_column`.

    Repeated rows give repeated results; an empty table gives an empty result.
    """
    return documents.select("doc_id", quality_column(documents.sparkSession, weights)("text").alias("score"))
