"""Locality-sensitive text digests: quartiles of hashed byte-triplet counts, and the length.

A digest is short, needs nothing but its own text, and changes little when the
text does. Byte triplets within a sliding window of five are hashed into 256
buckets; each bucket is written down as the quartile that its count falls into
among all buckets, two bits each, after one byte for the length on a log scale.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import work_dir

BUCKETS = 256
#: Places of a triplet's bytes after its first one.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
#: Two digests this many quartile steps apart (lengths included) have nothing in common.
FARTHEST = 320
#: Quartile steps that one step of the length byte counts for, and the most that lengths may add.
LENGTH_STEP, LENGTH_MOST = 2, 64


def text_digest(text: str) -> str:
    """Hexadecimal digest of the text; equal texts have equal digests."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint16)
    counts = np.zeros(BUCKETS, np.int64)
    n = len(data) - 4
    if n > 0:
        first = data[:n] * np.uint16(0x2F35)
        for salt, (b, c) in enumerate(TRIPLETS):
            mixed = (first ^ (data[b : b + n] * np.uint16(0x9E4D))) + data[c : c + n] * np.uint16(0x6A09 + 2 * salt)
            mixed ^= mixed >> np.uint16(7)
            counts += np.bincount((mixed * np.uint16(0x85EB)) >> np.uint16(8), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    length = min(255, round(12 * np.log2(1 + len(data) / 16)))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """1 for equal digests, down to 0 for texts with nothing in common."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    shifts = np.array([0, 2, 4, 6], np.uint8)
    qa, qb = ((x[1:, None] >> shifts & 3).astype(np.int64) for x in (a, b))
    steps = int(np.abs(qa - qb).sum()) + min(LENGTH_MOST, LENGTH_STEP * abs(int(a[0]) - int(b[0])))
    return 1 - min(steps, FARTHEST) / FARTHEST


def digest_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, digest)`` of every row; a null text counts as empty."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": [text_digest(t or "") for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(digest, "doc_id long, digest string")


_COMPARED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)
_EDGE = T.StructType(
    [*_COMPARED, T.StructField("part", T.IntegerType()), T.StructField("edge", T.StringType()), T.StructField("text", T.StringType())]
)


def _half_replaced(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(doc_id: int, text: str, own: str, following: str, next_digest: str) -> tuple:
    edited = _half_replaced(text, following)
    changed = text_digest(edited)
    sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), sha, own, changed, likeness(own, changed), likeness(own, next_digest)


def compare_with_next(documents: DataFrame) -> DataFrame:
    """How alike each text's digest is to that of a half-replaced copy, and of the next document.

    The next document is the one with the next smaller doc_id (after the
    smallest: the largest); its beginning replaces the text's last
    ``n_chars // 2`` code points. ``near_edited`` and ``near_next`` run from 0
    to 1. A null text counts as empty; rows with the same doc_id follow each
    other in the order of their texts; a single row is its own next one.

    Texts are shuffled once, into ranges of doc_id. A range's last row meets
    the first row of the next range in a second, small step.
    """
    columns = [f.name for f in _COMPARED]
    ordered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        F.col("doc_id").desc()
    ).sortWithinPartitions(F.col("doc_id").desc(), "text").withColumn("part", F.spark_partition_id())

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["part"]):
                own = text_digest(text)
                if before is None:
                    rows.append((doc_id, *[None] * 6, part, "first", text))
                else:
                    rows.append((*_compare(*before, text, own), part, None, None))
                before = doc_id, text, own
            yield pd.DataFrame(rows, columns=_EDGE.names).astype({"n_chars": "Int64"})
        if before is not None:
            yield pd.DataFrame([(before[0], *[None] * 6, part, "last", before[1])], columns=_EDGE.names)

    spark = documents.sparkSession
    folder = work_dir(spark, "digests")
    ordered.mapInPandas(walk, _EDGE).write.parquet(folder)
    walked = spark.read.schema(_EDGE).parquet(folder)

    # One row for each range: its last text and the first text of the range after it.
    firsts = walked.where("edge = 'first'").select("part", F.col("text").alias("next_text"))
    around = Window.orderBy("part")
    after = firsts.select("part").withColumn("next_part", F.lead("part").over(around))
    after = after.withColumn("next_part", F.coalesce("next_part", F.min("part").over(Window.partitionBy())))
    open_ends = (
        walked.where("edge = 'last'")
        .select("part", "doc_id", "text")
        .join(after, "part")
        .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
    )

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _compare(doc_id, text, text_digest(text), following, text_digest(following))
                for doc_id, text, following in zip(batch["doc_id"], batch["text"], batch["next_text"])
            ]
            yield pd.DataFrame(rows, columns=columns)

    closed = open_ends.select("doc_id", "text", "next_text").mapInPandas(close, _COMPARED)
    return walked.where("edge IS NULL").select(*columns).unionByName(closed)
