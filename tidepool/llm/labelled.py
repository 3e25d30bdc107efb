"""Bounded samples of labelled documents, and features gathered from them for model fitting.

Models are fitted on at most ``max_rows`` labelled documents, picked by a hash
of their id so that reruns and any partitioning pick the same ones. Scores are
always computed for every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id in decimal, modulo ``folds``."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(col.cast("string").cast("binary")) % folds


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of all rows of at most ``max_rows`` labelled documents.

    Labels that are null take no part; of several labels for one document the
    largest counts. The ids and labels picked are few enough to broadcast, so
    the texts are read once and never shuffled.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def extract_features(rows: DataFrame, features: Callable[[str], np.ndarray]) -> DataFrame:
    """``(doc_id, label, buckets)`` of each document in ``rows``, its feature buckets as packed 32-bit numbers.

    Of several rows with one doc_id a single one counts, however many there
    are. A null text counts as empty.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [features(text or "").astype("<u4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "buckets": packed})

    extracted = rows.mapInPandas(extract, "doc_id long, label int, buckets binary")
    return extracted.groupBy("doc_id").agg(F.max("label").alias("label"), F.max("buckets").alias("buckets"))


def gather_features(
    rows: DataFrame, features: Callable[[str], np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature buckets and labels of the documents, in id order, on the driver; see :func:`extract_features`.

    ``rows`` must be of a bounded number of documents, as from :func:`labelled_rows`.
    """
    found = extract_features(rows, features).collect()
    found.sort(key=lambda r: r["doc_id"])
    buckets = [np.frombuffer(r["buckets"], dtype="<u4").astype(np.int64) for r in found]
    return buckets, np.array([r["label"] for r in found], dtype=np.float64)


def seen_often(buckets: list[np.ndarray], n_buckets: int, least: int) -> np.ndarray:
    """Whether each bucket occurs in at least ``least`` of the rows."""
    counts = np.zeros(n_buckets, dtype=np.int64)
    for row in buckets:
        counts[row] += 1
    return counts >= least
