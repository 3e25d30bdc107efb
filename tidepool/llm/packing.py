"""Mixture-controlled packing of token streams into fixed-length sequences.

Every source is a queue of tokens in document order. Deficit round-robin serves
the queues: in each round a queue may send its quantum, its target share of a
sequence, and what it could not send (a fraction of a token) is carried over as
a deficit to the next round. The rounds are laid end to end and cut every
``length`` tokens, so each sequence holds the target mixture and only the very
last one can have padding. When a queue runs dry, the others share its place in
proportion.

What a queue has sent after any number of rounds follows from its deficit rule
alone, so no task has to replay the rounds before its own to know the places of
its tokens. One shuffle then brings together the tokens of each block of
sequences, where the sequences are filled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.bytepairs import text_encoder
from tidepool.operators.ordering import running
from tidepool.session import work_dir

SEQUENCE_LENGTH = 1024
#: Name of the queue that sources too small for a token in every sequence share.
POOLED = "\0pooled"
#: Starting places (one per input part and source, under 100 bytes each) up to which they are broadcast; beyond that
#: they are joined by a shuffle of the tokens, with the same result.
MAX_BROADCAST_PLACES = 500_000
#: Stands for a null source.
NO_SOURCE = "\0none"
#: Tokens in a block of sequences, which one task fills at once (one sequence, if that is longer).
BLOCK_TOKENS = 1 << 18
_ROUNDS_AT_ONCE = 4096
_PIECE = ("doc_id", "start", "length", "doc_tokens", "offset", "ids_crc32")
_SEQUENCES = f"sequence_id long, tokens long, ids binary, pieces array<struct<{', '.join(f'{c}: long' for c in _PIECE)}>>"


@dataclass
class Schedule:
    """What every queue has sent by the start of each phase of rounds; within a phase the quanta are constant."""

    rounds: np.ndarray
    sent: np.ndarray

    def sent_by(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has sent before each of the rounds (rows)."""
        phase = np.clip(np.searchsorted(self.rounds, rounds, side="right") - 1, 0, len(self.rounds) - 2)
        gone = np.minimum(rounds, self.rounds[-1]) - self.rounds[phase]
        share = gone / (self.rounds[phase + 1] - self.rounds[phase])
        low, high = self.sent[phase], self.sent[phase + 1]
        return low + np.floor(share[:, None] * (high - low)).astype(np.int64)

    def rounds_of(self, queue: int, first: int, past: int) -> tuple[int, int]:
        """Rounds that between them send the queue's tokens from ``first`` up to ``past``."""
        column = self.sent[:, queue]

        def about(token: int) -> float:
            phase = min(max(int(np.searchsorted(column, token, side="right")) - 1, 0), len(column) - 2)
            width = max(1, int(column[phase + 1] - column[phase]))
            span = self.rounds[phase + 1] - self.rounds[phase]
            return float(self.rounds[phase] + (token - column[phase]) / width * span)

        return max(0, int(about(first)) - 2), min(int(self.rounds[-1]), int(about(past)) + 3)


def plan_rounds(tokens: np.ndarray, weights: np.ndarray, length: int = SEQUENCE_LENGTH) -> Schedule:
    """Rounds that empty queues of so many tokens, serving those left in proportion to their weights."""
    rounds, sent = [0], [np.zeros(len(tokens), np.int64)]
    while (left := tokens - sent[-1]).any():
        quantum = np.where(left > 0, weights, 0.0)
        quantum = length * quantum / quantum.sum()
        some = quantum > 0
        # The phase ends when the first queue runs dry.
        span = max(1, int(np.ceil((left[some] / quantum[some]).min() - 1e-6)))
        sent.append(sent[-1] + np.minimum(left, np.round(span * quantum).astype(np.int64)))
        if (sent[-1] == sent[-2]).all():
            sent[-1] = sent[-2] + np.minimum(left, 1)
        rounds.append(rounds[-1] + span)
    if len(rounds) == 1:
        rounds, sent = [0, 1], sent * 2
    return Schedule(np.array(rounds, np.int64), np.stack(sent))


def pieces_of(schedule: Schedule, queue: int, first: int, count: int, length: int) -> np.ndarray:
    """Rows ``(start, length, place)`` of a stretch of ``count`` tokens of a queue from ``first`` on, cut at sequences' ends."""
    low, high = schedule.rounds_of(queue, first, first + count)
    found = []
    for at in range(low, high, _ROUNDS_AT_ONCE):
        sent = schedule.sent_by(np.arange(at, min(high, at + _ROUNDS_AT_ONCE) + 1))
        begins, ends = np.maximum(sent[:-1, queue], first), np.minimum(sent[1:, queue], first + count)
        some = np.flatnonzero(ends > begins)
        # Before a queue's turn lie all earlier rounds, and this round's turns of the queues before it.
        before = sent[some].sum(axis=1) + (sent[some + 1, :queue] - sent[some, :queue]).sum(axis=1)
        place = before + begins[some] - sent[some, queue]
        found.append(np.stack([begins[some] - first, ends[some] - begins[some], place], axis=1))
    starts, sizes, places = np.concatenate(found).T
    # A turn may cross the end of a sequence.
    cuts = (places + sizes - 1) // length - places // length + 1
    row = np.repeat(np.arange(len(starts)), cuts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    sequence = places[row] // length + nth
    begin = np.maximum(places[row], sequence * length)
    end = np.minimum(places[row] + sizes[row], (sequence + 1) * length)
    return np.stack([starts[row] + begin - places[row], end - begin, begin], axis=1)


def cut_documents(documents: pa.RecordBatch, queues: np.ndarray, schedule: Schedule, length: int) -> pa.RecordBatch:
    """The part of each document that lies in each block of sequences, with the places and lengths of its pieces."""
    order = np.lexsort((documents["first"].to_numpy(), queues))
    documents, queues = documents.take(pa.array(order)), queues[order]
    first, count = documents["first"].to_numpy(), documents["tokens"].to_numpy()
    ends = np.cumsum(count)
    begins = ends - count
    # Documents that follow each other in a queue are placed as one stretch.
    apart = (queues[1:] != queues[:-1]) | (first[1:] != first[:-1] + count[:-1])
    heads = np.flatnonzero(np.append(True, apart))
    found = []
    for head, last in zip(heads, np.append(heads[1:], len(first)) - 1):
        pieces = pieces_of(schedule, queues[head], first[head], ends[last] - begins[head], length)
        found.append(pieces + [begins[head], 0, 0])
    starts, _, places = np.concatenate(found).T
    cuts = np.union1d(starts, begins)
    piece = np.searchsorted(starts, cuts, side="right") - 1
    places = places[piece] + cuts - starts[piece]
    document = np.searchsorted(begins, cuts, side="right") - 1
    block = places // (max(1, BLOCK_TOKENS // length) * length)
    rows = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (block[1:] != block[:-1])))
    owner, bounds = document[rows], pa.array(np.append(rows, len(cuts)), pa.int32())
    start, sizes = cuts[rows] - begins[owner], np.diff(np.append(cuts[rows], ends[-1]))
    ids, widths = documents["ids"].to_pylist(), pc.binary_length(documents["ids"]).to_numpy() // count
    low, high = start * widths[owner], (start + sizes) * widths[owner]
    return pa.RecordBatch.from_pydict({
        "block": block[rows],
        "doc_id": documents["doc_id"].take(pa.array(owner)),
        "doc_tokens": count[owner],
        "start": start,
        "places": pa.ListArray.from_arrays(bounds, pa.array(places)),
        "lengths": pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(cuts, ends[-1])))),
        "ids": pa.array([ids[i][a:b] for i, a, b in zip(owner.tolist(), low.tolist(), high.tolist())], pa.binary()),
    })


def fill_sequences(parts: pa.Table, length: int, pad_id: int) -> pa.Table:
    """The sequences of one block, from the parts of documents that :func:`cut_documents` gives for it."""
    places, lengths = (pc.list_flatten(parts[name]).to_numpy() for name in ("places", "lengths"))
    n_pieces = pc.list_value_length(parts["places"]).to_numpy()
    part = np.repeat(np.arange(len(n_pieces)), n_pieces)
    before = np.cumsum(lengths) - lengths
    starts = parts["start"].to_numpy()[part] + before - before[np.cumsum(n_pieces) - n_pieces][part]
    low = places.min() // length * length
    widths = pc.binary_length(parts["ids"]).to_numpy() // np.add.reduceat(lengths, np.cumsum(n_pieces) - n_pieces)
    ids = np.concatenate([np.frombuffer(ids, f"<u{width}") for ids, width in zip(parts["ids"].to_pylist(), widths)])
    room = np.full((places.max() // length + 1) * length - low, pad_id, "<u4")
    room[np.repeat(places - low - before, lengths) + np.arange(len(ids))] = ids

    order = np.argsort(places)
    sequences, heads = np.unique(places[order] // length, return_index=True)
    tokens = np.add.reduceat(lengths[order], heads)
    sizes = np.where(tokens & (tokens - 1) == 0, tokens, length)
    begins = sequences * length - low
    owner = pa.array(part[order])
    filled, low_byte = memoryview(room.tobytes()), 4 * (places[order] - low)
    past_byte = low_byte + 4 * lengths[order]
    pieces = {
        "doc_id": parts["doc_id"].take(owner).combine_chunks(),
        "start": pa.array(starts[order]),
        "length": pa.array(lengths[order]),
        "doc_tokens": parts["doc_tokens"].take(owner).combine_chunks(),
        "offset": pa.array(places[order] % length),
        "ids_crc32": pa.array([crc32(filled[a:b]) for a, b in zip(low_byte.tolist(), past_byte.tolist())], pa.int64()),
    }
    return pa.table({
        "sequence_id": sequences,
        "tokens": tokens,
        "ids": pa.array([room[a : a + n].tobytes() for a, n in zip(begins.tolist(), sizes.tolist())], pa.binary()),
        "pieces": pa.ListArray.from_arrays(
            pa.array(np.append(heads, len(order)), pa.int32()), pa.StructArray.from_arrays(pieces.values(), pieces.keys())
        ),
    })


def narrow(ids: bytes) -> bytes:
    """The same numbers in two bytes each, if all of these four-byte numbers fit."""
    numbers = np.frombuffer(ids, "<u4")
    return numbers.astype("<u2").tobytes() if numbers.max() < 1 << 16 else ids


def tokenize(
    documents: DataFrame, make_encoder: Callable[[], Callable[[str], bytes]], end_id: int = 0
) -> DataFrame:
    """Store and return ``(part, doc_id, source, first, tokens, ids)``: each text's ids and their place in its queue.

    ``first`` counts the tokens of the same source earlier in the same part of
    the input; ``ids`` holds little-endian unsigned numbers of two bytes each, or
    of four if a number of the document needs them.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, sent = make_encoder(), TaskContext.get().partitionId(), {}
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some, rows = batch.iloc[at : at + 1000], []
                for doc_id, source, text in zip(some["doc_id"], some["source"], some["text"]):
                    ids = encoder(text or "") + end
                    first = sent.get(source, 0)
                    sent[source] = first + len(ids) // 4
                    rows.append((part, doc_id, source, first, len(ids) // 4, narrow(ids)))
                yield pd.DataFrame(rows, columns=["part", "doc_id", "source", "first", "tokens", "ids"])

    folder = work_dir(documents.sparkSession, "tokens")
    documents.select("doc_id", F.coalesce("source", F.lit(NO_SOURCE)).alias("source"), "text").mapInPandas(
        encode, "part int, doc_id long, source string, first long, tokens long, ids binary"
    ).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def take_turns(documents: DataFrame) -> DataFrame:
    """Put documents of small sources into one queue in which each source is spread evenly from end to end.

    A small source's share of a sequence is a fraction of a token. It saves its
    share up, and sends a document when as large a part of the queue has passed as
    of its own tokens. ``first``, a document's place among the ``source_tokens``
    of its source, becomes its place in the queue.
    """
    passed = (F.col("first") + F.col("tokens") / 2) / F.col("source_tokens")
    turns = documents.withColumn("turn", F.floor(passed * F.lit(float(1 << 40))).cast("long"))
    order = ["turn", "source", "first"]
    summed = running(turns, keys=[], order=order, aggregates={"before": ("sum", "tokens")}, inclusive=False)
    return summed.withColumn("first", F.coalesce("before", F.lit(0)))


def pack_tokens(
    tokens: DataFrame, *, mixture: Mapping[str, float] | None = None, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Sequences that hold every stored token in exactly one place.

    ``tokens`` comes from :func:`tokenize`. ``mixture`` gives sources their
    target share of every sequence (any positive weights; a source it leaves out
    gets its share of the corpus); by default every source gets its share of the
    corpus, so that all run dry together. Sources with less than one token in
    ``length`` of the corpus share one queue, which bounds the number of queues,
    and take turns in it by their shares (:func:`take_turns`).

    Returns ``(sequence_id, tokens, ids, pieces)``. ``ids`` holds little-endian
    unsigned 32-bit numbers: ``tokens`` of them come from documents, and
    ``pad_id`` fills the sequence up to ``length``, unless ``tokens`` is a power
    of two. ``pieces`` tells in order which tokens of which document they are,
    with the CRC-32 of each piece's ids as they stand in the sequence.
    """
    per_part = tokens.groupBy("part", "source").agg(F.sum("tokens").alias("tokens"))
    total = per_part.agg(F.sum("tokens")).scalar()
    sizes = per_part.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    named = F.lit(False) if not mixture else F.col("source").isin(list(mixture))
    own = (F.col("source_tokens") * length >= total) | named
    queue_of = sizes.withColumn("queue", F.when(own, F.col("source")).otherwise(F.lit(POOLED)))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_part.join(queue_of, "source").withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    queues = sorted(placed.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect(), key=lambda q: q["queue"])
    names = {q["queue"]: i for i, q in enumerate(queues)}
    amounts = np.array([q["tokens"] for q in queues], np.int64)
    shares = amounts / max(1, amounts.sum())
    if mixture:
        shares = np.array([float(mixture.get(name, shares[i])) for name, i in names.items()])
        if (shares <= 0).any():
            raise ValueError("a source's target share must be positive")
    schedule = plan_rounds(amounts, shares, length)
    places = placed.drop("tokens")
    if places.count() <= MAX_BROADCAST_PLACES:
        places = F.broadcast(places)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                queue = np.array([names[name] for name in some["queue"].to_pylist()])
                yield cut_documents(some, queue, schedule, length)

    def fill(parts: pa.Table) -> pa.Table:
        return fill_sequences(parts, length, pad_id)

    queued = tokens.join(places, ["part", "source"]).withColumn("first", F.col("base") + F.col("first"))
    columns = ["doc_id", "queue", "first", "tokens", "ids"]
    in_order = queued.select(*columns)
    if POOLED in names:
        pooled = F.col("queue") == POOLED
        in_order = queued.where(~pooled).select(*columns).unionByName(take_turns(queued.where(pooled)).select(*columns))
    parts = in_order.mapInArrow(
        cut,
        "block long, doc_id long, doc_tokens long, start long, places array<long>, lengths array<long>, ids binary",
    )
    return parts.groupBy("block").applyInArrow(fill, _SEQUENCES)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """One row for each piece of a document in the sequences."""
    pieces = sequences.select("sequence_id", F.inline("pieces"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    mixture: Mapping[str, float] | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize every text, end it with id 0, and pack all tokens into sequences; see :func:`pack_tokens`.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names. A null text counts as empty and is one token long.
    Null is a source like any other. An empty table gives an empty result.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_tokens(tokenize(documents, lambda: text_encoder(path)), mixture=mixture, length=length)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    mixture: Mapping[str, float] | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Where each piece of each document lies in the sequences of :func:`pack_sequences`; see :func:`list_pieces`."""
    return list_pieces(pack_sequences(documents, tokenizer_file, mixture=mixture, length=length))
