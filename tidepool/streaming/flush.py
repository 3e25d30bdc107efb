"""Marker-flushed words per channel as stateful streaming operators.

State per channel is what was typed since the last marker (a number of words,
or a map of each word to its count and first ``seq``) and the last ``seq``
processed. What a marker reports depends on the rows before it, so deliveries
have to come in ``seq`` order from one micro-batch to the next; one that comes
too late stops the query instead of giving a wrong result.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Ship this module's code to Python workers with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = StructType(
    [
        StructField("channel", LongType()),
        StructField("marker_seq", LongType()),
        StructField("words", LongType()),
    ]
)

#: Each segment's distinct words in first-seen order, and how often each was typed.
WORDS_SCHEMA = StructType(
    [
        StructField("channel", LongType()),
        StructField("marker_seq", LongType()),
        StructField("words", ArrayType(StringType())),
        StructField("counts", ArrayType(LongType())),
    ]
)

_STATE = StructType([StructField("open_words", LongType()), StructField("last_seq", LongType())])

_WORD = StructType([StructField("word", StringType())])
_SEEN = StructType([StructField("n", LongType()), StructField("first_seq", LongType())])
_LAST = StructType([StructField("last_seq", LongType())])


def _in_order(channel: int, rows: Iterator[pd.DataFrame], columns: list[str], last: int | None) -> pd.DataFrame:
    """A micro-batch's rows of one channel by ``seq``; fails if any comes before the ``last`` one processed."""
    batch = pd.concat([part[columns] for part in rows], ignore_index=True).sort_values("seq", ignore_index=True)
    first = batch["seq"].iloc[0]
    if last is not None and first < last:
        raise ValueError(f"channel {channel}: delivery {first} came after delivery {last}; files have to land in seq order")
    return batch


def flush_segments(seqs: np.ndarray, markers: np.ndarray, carried: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Given rows in seq order, return (marker seqs, words per marker, count left open).

    ``carried`` words were counted before these rows; the first marker adds them.
    """
    if len(seqs) == 0:
        return seqs, seqs, carried
    words = np.cumsum(~markers) + carried
    at = np.flatnonzero(markers)
    totals = words[at]
    per_marker = np.diff(np.concatenate(([0], totals)))
    open_count = int(words[-1] - (totals[-1] if len(at) else 0))
    return seqs[at], per_marker, open_count


class FlushTotalProcessor(StatefulProcessor):
    """Emit (channel, marker_seq, words) at every marker; rows are ``channel, seq, marker``, each seq once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("open_segment", _STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        carried, last = self.state.get() if self.state.exists() else (0, None)
        batch = _in_order(key[0], rows, ["seq", "marker"], last)
        seqs = batch["seq"].to_numpy(dtype=np.int64)
        marker_seqs, totals, open_count = flush_segments(seqs, batch["marker"].to_numpy(dtype=bool), carried)
        self.state.update((open_count, int(seqs[-1])))
        if len(marker_seqs):
            yield pd.DataFrame(
                {"channel": np.full(len(marker_seqs), key[0], dtype=np.int64), "marker_seq": marker_seqs, "words": totals}
            )

    def close(self) -> None:
        pass


class FlushWordsProcessor(StatefulProcessor):
    """Emit each segment's distinct words and their counts at every marker; rows are ``channel, seq, word, marker``.

    Only the segment that a micro-batch leaves open goes through the state:
    segments that begin and end inside the batch are counted in memory.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getMapState("open_words", _WORD, _SEEN)
        self.last = handle.getValueState("last_seq", _LAST)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = self.last.get()[0] if self.last.exists() else None
        batch = _in_order(key[0], rows, ["seq", "word", "marker"], last)
        self.last.update((int(batch["seq"].iloc[-1]),))
        markers = batch["marker"].to_numpy(dtype=bool)
        batch["segment"] = np.cumsum(markers) - markers
        # Rows are in seq order, so groups come out in first-seen order.
        typed = batch[~markers].groupby(["segment", "word"], sort=False)["seq"].agg(["size", "first"]).reset_index()
        marker_seqs = batch["seq"].to_numpy()[markers]
        bounds = np.searchsorted(typed["segment"].to_numpy(), np.arange(len(marker_seqs) + 1))
        words, counts, firsts = typed["word"].tolist(), typed["size"].tolist(), typed["first"].tolist()

        flushed = []
        for segment, marker_seq in enumerate(marker_seqs.tolist()):
            part = slice(bounds[segment], bounds[segment + 1])
            if segment == 0:
                total = self._carried()
                for word, n in zip(words[part], counts[part]):
                    total[word] = total.get(word, 0) + n
                self.open.clear()
                flushed.append((key[0], marker_seq, list(total), list(total.values())))
            else:
                flushed.append((key[0], marker_seq, words[part], counts[part]))
        for word, n, first in zip(words[bounds[-1] :], counts[bounds[-1] :], firsts[bounds[-1] :]):
            before = None if flushed else self.open.getValue((word,))
            self.open.updateValue((word,), (before[0] + n, before[1]) if before else (n, first))
        if flushed:
            yield pd.DataFrame(flushed, columns=WORDS_SCHEMA.names)

    def _carried(self) -> dict[str, int]:
        """Counts of the words of the open segment, in first-seen order."""
        seen = sorted((first, word, n) for (word,), (n, first) in self.open.iterator())
        return {word: n for _, word, n in seen}

    def close(self) -> None:
        pass
