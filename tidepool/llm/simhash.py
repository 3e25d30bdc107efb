"""Near-duplicate groups from SimHash fingerprints, found by pigeonring filtering.

A fingerprint has one bit per bit of a 64-bit hash: set when over half of the
text's word shingles have it set. Two texts are linked when their fingerprints
differ in at most ``max_distance`` bits.

Candidates come from the pigeonring principle. Cut the fingerprint into
``max_distance + 1`` segments laid out as a ring. If two fingerprints differ in
at most ``max_distance`` bits in all, then from some segment on, every chain of
``l`` consecutive segments differs in at most ``l * max_distance / segments``
bits: none in the first, one in the first two, and so on. So a pair agrees on
one whole segment and on at least one half of the next, which serves as the
join key; longer chains are then checked one segment at a time, and only what
passes them all gets the full count.

Copies cost nothing: each distinct fingerprint takes part once. Within a key,
fingerprints are linked into a spanning forest instead of all pairs, which
keeps every component whole and the number of links below the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.graph import connected_components
from tidepool.session import work_dir

HASH_BITS = 64
HASH_SEED = 42
#: Fingerprints of one key that one task compares; a key with more is dealt out as pairs of blocks.
BLOCK = 1 << 16
#: Runs of equal keys up to this length are compared side by side over a whole batch.
SHORT_RUN = 32


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included, as an unsigned 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle is one shingle; one with no words gives zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    if len(words) > shingle_words:
        ends = ends[shingle_words - 1 :]
    else:
        ends = ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends)), dtype="<u8")
    counts = np.zeros(HASH_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        octets = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` holds the 64 bits as a signed long."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter((fingerprint(text or "", shingle_words) for text in batch["text"]), dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": found.view(np.int64)})

    return documents.select("doc_id", "text").mapInPandas(digest, "doc_id long, fp long")


class Ring:
    """The segments of a fingerprint and the bit budgets of their chains."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.segments = max_distance + 1
        edges = [i * HASH_BITS // self.segments for i in range(self.segments + 1)]
        self.masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
        halves = []
        for a, b in zip(edges, edges[1:]):
            mid = (a + b) // 2
            halves.append((((1 << (mid - a)) - 1) << a, ((1 << (b - mid)) - 1) << mid))
        #: One mask per join key: a whole segment and half of the next.
        self.keys = [
            self.masks[i] | half for i in range(self.segments) for half in halves[(i + 1) % self.segments]
        ]
        #: For each start: the growing masks of its chains and their budgets, shortest first.
        self.chains = []
        for i in range(self.segments):
            chain, grown = [], self.masks[i]
            for length in range(2, self.segments + 1):
                grown |= self.masks[(i + length - 1) % self.segments]
                chain.append((np.uint64(grown), length * max_distance // self.segments))
            self.chains.append(chain)

    def near(self, differing: np.ndarray, start: np.ndarray | int) -> np.ndarray:
        """Which XORed pairs stay within every chain's budget from their start on; the last chain is the whole ring."""
        left = np.arange(len(differing))
        starts = np.broadcast_to(np.asarray(start), differing.shape)
        for step in range(self.segments - 1):
            masks = np.array([chain[step][0] for chain in self.chains], np.uint64)
            budget = self.chains[0][step][1]
            left = left[np.bitwise_count(differing[left] & masks[starts[left]]) <= budget]
        return left


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _spanning_links(members: np.ndarray, start: int, ring: Ring) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect every pair within reach, directly or through others; each member is linked to once."""
    left, frontier = members, []
    while len(left) or frontier:
        if not frontier:
            frontier, left = [left[0]], left[1:]
        centre = frontier.pop()
        hit = ring.near(left ^ centre, start)
        if len(hit):
            yield centre, left[hit]
            frontier.extend(left[hit])
            left = np.delete(left, hit)


def _link_batch(keys: np.ndarray, starts: np.ndarray, fps: np.ndarray, ring: Ring) -> list[np.ndarray]:
    """Links inside runs of equal keys; rows are sorted by key."""
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lengths = np.diff(np.append(edges, len(keys)))
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    run = np.repeat(np.arange(len(edges)), lengths)
    found = []
    for apart in range(1, int(min(lengths.max(), SHORT_RUN))):
        at = np.flatnonzero((run[apart:] == run[:-apart]) & short[apart:])
        at = at[ring.near(fps[at] ^ fps[at + apart], starts[at])]
        found.append(np.stack([fps[at], fps[at + apart]], axis=1))
    for i in np.flatnonzero(lengths > SHORT_RUN):
        members = fps[edges[i] : edges[i] + lengths[i]]
        for centre, others in _spanning_links(members, int(starts[edges[i]]), ring):
            found.append(np.stack([np.full(len(others), centre, np.uint64), others], axis=1))
    return found


def near_links(distinct: DataFrame, max_distance: int, *, block: int = BLOCK) -> DataFrame:
    """Links ``(src, dst)`` that connect all of ``distinct(fp)`` within ``max_distance`` bits of each other.

    Not every linked pair is listed, but its two members are always joined by
    a path of listed links.
    """
    if max_distance == 0:
        return distinct.select(F.col("fp").alias("src"), F.col("fp").alias("dst")).where(F.lit(False))
    ring = Ring(max_distance)
    keyed = distinct.select(
        "fp",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("way"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
                    for k, mask in enumerate(ring.keys)
                ]
            )
        ).alias("key"),
    ).select("fp", "key.way", "key.bits")
    # A key with more than a block of fingerprints is compared block by block: each member joins every pair of its own.
    crowded = (
        keyed.groupBy("way", "bits")
        .count()
        .where(F.col("count") > block)
        .select("way", "bits", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (
        keyed.join(crowded, ["way", "bits"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fp", "way", F.xxhash64("way", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bits")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def rows(parts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
            cells, ways, fps = (np.concatenate([p[i] for p in parts]) for i in range(3))
            found = _link_batch(cells, ways // 2, fps.view(np.uint64), ring)
            if found:
                links = np.concatenate(found).view(np.int64)
                yield pd.DataFrame({"src": links[:, 0], "dst": links[:, 1]})

        for batch in batches:
            part = [batch[c].to_numpy() for c in ("cell", "way", "fp")]
            if not len(part[0]):
                continue
            last = np.searchsorted(part[0], part[0][-1])
            if last or (held and held[-1][0][-1] != part[0][0]):
                # The last cell may go on in the next batch.
                yield from rows([*held, [p[:last] for p in part]])
                held = []
            held.append([p[last:] for p in part])
        if held:
            yield from rows(held)

    return (
        dealt.repartition("cell")
        .sortWithinPartitions("cell")
        .select("cell", "way", "fp")
        .mapInPandas(link, "src long, dst long")
    )


def near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, block: int = BLOCK
) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row: its fingerprint and the smallest doc_id it is linked to.

    Links chain: a document belongs to everything reachable from it. Reads only
    ``doc_id`` and ``text``. Null and empty texts have fingerprint zero and are
    linked like any other; repeated rows give repeated results; an empty table
    gives an empty result.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "fingerprints")
    fingerprints(documents, shingle_words).write.parquet(folder)
    marked = spark.read.parquet(folder)
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = near_links(classes.select("fp"), max_distance, block=block)
    links_folder = work_dir(spark, "links")
    links.distinct().write.parquet(links_folder)
    links = spark.read.parquet(links_folder)
    linked = connected_components(links.select(F.col("src").alias("id")), links)
    joined = classes.join(linked.withColumnRenamed("id", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    first = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = joined.join(first, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select("doc_id", "fp", "component_id")


def hex_fingerprint(column: str = "fp"):
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
