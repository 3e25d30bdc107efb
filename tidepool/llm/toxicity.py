"""Toxicity scores from a factorization machine over hashed terms.

A linear model gives each term its own weight. The factorization machine adds
a short vector per term, and the dot products of all pairs of vectors, so that
two terms together (an insult and the group it is aimed at) can weigh more, or
less, than the sum of both. The pair sum costs no more than a pass over the
terms: it is half of |sum of vectors|^2 - sum of |vector|^2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.labelled import extract_features, labelled_rows, seen_often
from tidepool.llm.terms import WORDS, WordHashes, ngram_buckets

BITS = 20
#: Letters of a long word that stand for its inflected forms.
STEM = 6


@dataclass
class FactorizationMachine:
    """Bias, term weights and term vectors; terms unseen in training hold zeros."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logit(self, terms: np.ndarray) -> float:
        v = self.vectors[terms]
        total = v.sum(axis=0, dtype=np.float64)
        pairs = 0.5 * (float(total @ total) - float((v.astype(np.float64) ** 2).sum()))
        return self.bias + float(self.weights[terms].sum(dtype=np.float64)) + pairs


def text_terms(text: str, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed lower-case words of the text, and the stems of its long words."""
    words = set(WORDS.findall(text.lower()))
    words |= {f"{word[:STEM]}-" for word in words if len(word) > STEM}
    return ngram_buckets(hashes.of(words), 1, BITS)


def _soft(x: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.maximum(np.abs(x) - by, 0)


def fit_machine(
    rows: list[np.ndarray],
    labels: np.ndarray,
    *,
    factors: int = 4,
    epochs: int = 12,
    rate: float = 0.5,
    vector_rate: float = 0.05,
    shrink: float = 0.3,
    vector_shrink: float = 1.0,
    toxic_weight: float = 3.0,
    least_rows: int = 3,
    batch: int = 256,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit by mini-batch AdaGrad with soft thresholding, which leaves chance terms at zero.

    Terms in fewer than ``least_rows`` rows keep no parameters. With no rows,
    or labels of one kind only, the model returns that constant answer.
    """
    n = 1 << BITS
    weights, vectors = np.zeros(n, np.float32), np.zeros((n, factors), np.float32)
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    bias = float(np.log(share / (1 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return FactorizationMachine(bias, weights, vectors)

    kept = seen_often(rows, n, least_rows)
    names = np.flatnonzero(kept)
    place = np.zeros(n, np.int64)
    place[names] = np.arange(len(names))
    rows = [place[r[kept[r]]] for r in rows]

    rng = np.random.default_rng(seed)
    w, v = np.zeros(len(names)), rng.normal(0, 0.05, (len(names), factors))
    w_sq, v_sq, b_sq = np.ones(len(names)), np.ones((len(names), factors)), 1.0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            picked = order[at : at + batch]
            sizes = np.array([len(rows[i]) for i in picked])
            terms = np.concatenate([rows[i] for i in picked])
            owner = np.repeat(np.arange(len(picked)), sizes)
            vt = v[terms]
            total = np.stack([np.bincount(owner, vt[:, f], len(picked)) for f in range(factors)], axis=1)
            squares = np.bincount(owner, (vt**2).sum(axis=1), len(picked))
            logit = bias + np.bincount(owner, w[terms], len(picked)) + 0.5 * ((total**2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[picked])
            error *= np.where(labels[picked] > 0, toxic_weight, 1.0)
            b_sq += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(b_sq)
            g = np.bincount(terms, error[owner], len(names))
            w_sq += g**2
            step = rate / np.sqrt(w_sq)
            w = _soft(w - step * g, step * shrink)
            for f in range(factors):
                g = np.bincount(terms, error[owner] * (total[owner, f] - vt[:, f]), len(names))
                v_sq[:, f] += g**2
                step = vector_rate / np.sqrt(v_sq[:, f])
                v[:, f] = _soft(v[:, f] - step * g, step * vector_shrink)
    weights[names], vectors[names] = w, v
    return FactorizationMachine(float(bias), weights, vectors)


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, max_rows: int = 20_000) -> FactorizationMachine:
    """Fit on at most ``max_rows`` of the documents labelled in ``labels(doc_id, toxic)``.

    The terms of these documents meet in one task, which fits the machine; the
    driver gets only the parameters that are not zero.
    """
    hashes = WordHashes()
    sample = extract_features(
        labelled_rows(documents, labels, "toxic", max_rows), lambda text: text_terms(text, hashes)
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, marks = [], []
        for batch in batches:
            rows += [np.frombuffer(packed, "<u4") for packed in batch["buckets"]]
            marks += batch["label"].tolist()
        machine = fit_machine(rows, np.array(marks, np.float64))
        used = np.flatnonzero((machine.weights != 0) | machine.vectors.any(axis=1))
        parts = {"terms": used, "weights": machine.weights[used], "vectors": machine.vectors[used]}
        yield pd.DataFrame({"bias": [machine.bias]} | {name: [part.tobytes()] for name, part in parts.items()})

    in_order = sample.coalesce(1).sortWithinPartitions("doc_id")
    fitted = in_order.mapInPandas(fit, "bias double, terms binary, weights binary, vectors binary").collect()
    # Without any labelled document there may be no task, and this stays the model.
    machine = fit_machine([], np.zeros(0))
    for row in fitted:
        used = np.frombuffer(row["terms"], np.int64)
        machine.bias = row["bias"]
        machine.weights[used] = np.frombuffer(row["weights"], np.float32)
        machine.vectors[used] = np.frombuffer(row["vectors"], np.float32).reshape(len(used), machine.vectors.shape[1])
    return machine


def toxicity_column(spark: SparkSession, machine: FactorizationMachine) -> Callable[[str], Column]:
    """Column function from a text column to the estimated probability (0 to 1) that the text is toxic.

    A null or empty text has no terms and gets the model's base rate.
    """
    shared = spark.sparkContext.broadcast(machine)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, model = WordHashes(), shared.value
        for batch in batches:
            logits = np.array([model.logit(text_terms(text or "", hashes)) for text in batch], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return F.pandas_udf(score, "double")


def score_toxicity(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``(doc_id, score)`` of every row; see :func:`toxicity_column`.

    Repeated rows give repeated results; an empty table gives an empty result.
    """
    return documents.select("doc_id", toxicity_column(documents.sparkSession, machine)("text").alias("score"))
