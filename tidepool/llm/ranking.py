"""Ranked lexical search of many items over all documents, with two trees at once.

A document scores by the terms that it shares with an item: rare terms weigh
more, repeats count less and less, and long documents are marked down. Each
task builds a tree over a batch of documents and one over the items; every node
holds, for each term, the most that any document or item below it has. The product of two
nodes is then a bound for all pairs below them. Where it stays under the weakest
20th-best score of those items so far, the whole batch of pairs is left out, and
the result is still exact.

Documents are tokenized once, into a table of the terms that items use. Scores are whole
numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import work_dir

#: Bytes of item text that are searched for at once; more items are searched for in blocks of about this size.
BLOCK_BYTES = 1 << 20

# ASCII characters that are not letters or digits separate terms; only A-Z are lower-cased.
_APART = bytes(c for c in range(128) if chr(c) not in string.ascii_letters + string.digits)
_TERM_BYTES = bytes.maketrans(_APART + string.ascii_uppercase.encode(), b" " * len(_APART) + string.ascii_lowercase.encode())

# Documents and items below a node of the lowest level, and nodes below a higher one.
_FAN = 8
# Terms by whose presence documents and items are sorted, so that neighbours are alike.
_SORT_TERMS = 24


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


class Rows:
    """Sparse rows: row ``i`` has ``values[starts[i]:starts[i + 1]]`` at the ascending ``terms`` of the same range."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, starts: np.ndarray):
        self.terms, self.values, self.starts = terms, values, starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Rows:
        lengths = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], lengths)
        return Rows(self.terms[at], self.values[at], starts)

    def maxima(self, n_terms: int) -> Rows:
        """One row for each ``_FAN`` rows, with the largest value of every term."""
        node = np.repeat(np.arange(len(self)) // _FAN, np.diff(self.starts))
        key = node * n_terms + self.terms
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        values = np.maximum.reduceat(self.values[order], first)
        nodes = -(-len(self) // _FAN)
        return Rows(key[first] % n_terms, values, np.searchsorted(key[first], np.arange(nodes + 1) * n_terms))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Products of all rows, none of them empty, with one or more columns of term weights."""
        values = self.values if weights.ndim == 1 else self.values[:, None]
        return np.add.reduceat(weights[self.terms] * values, self.starts[:-1], axis=0)

    def sorted_by(self, marks: np.ndarray) -> np.ndarray:
        """An order of the rows in which those with the same marked terms are neighbours; ``marks`` has a bit a term."""
        return np.argsort(np.add.reduceat(marks[self.terms], self.starts[:-1]), kind="stable")


def _tree(rows: Rows, n_terms: int) -> list[Rows]:
    """The rows, then ever fewer nodes above them."""
    levels = [rows]
    while len(levels[-1]) > _FAN:
        levels.append(levels[-1].maxima(n_terms))
    return levels


def _below(nodes: np.ndarray, n_children: int) -> np.ndarray:
    children = (nodes[:, None] * _FAN + np.arange(_FAN)).ravel()
    return children[children < n_children]


class Search:
    """The best documents so far for each item; ``items`` are rows of term counts, none of them empty."""

    def __init__(self, items: Rows, n_terms: int, k: int):
        marks = np.zeros(n_terms, np.int64)
        common = np.argsort(-np.bincount(items.terms, minlength=n_terms), kind="stable")[:_SORT_TERMS]
        marks[common] = 1 << np.arange(len(common))[::-1]
        self.marks, self.n_terms, self.k = marks, n_terms, k
        self.order = items.sorted_by(marks)
        self.items = _tree(items.take(self.order), n_terms)
        if len(self.items) == 1:
            self.items.append(items.maxima(n_terms))
        self.scores = np.zeros((len(items), k), np.int64)
        self.doc_ids = np.zeros((len(items), k), np.int64)

    def add(self, doc_ids: np.ndarray, documents: Rows) -> None:
        """Search a batch of documents, none of them without terms."""
        order = documents.sorted_by(self.marks)
        self.batch_ids, self.documents = doc_ids[order], _tree(documents.take(order), self.n_terms)
        top = len(self.documents) - 1
        for node in range(len(self.items[-1])):
            self._visit(len(self.items) - 1, node, top, np.arange(len(self.documents[top])))

    def _weights(self, level: int, node: int) -> np.ndarray:
        held = self.items[level]
        weights = np.zeros(self.n_terms, np.int64)
        span = slice(held.starts[node], held.starts[node + 1])
        weights[held.terms[span]] = held.values[span]
        return weights

    def _promising(self, level: int, node: int, depth: int, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The document nodes that may still hold a result for an item below ``node``, the best first."""
        bounds = self.documents[depth].take(nodes).times(weights)
        size = _FAN**level
        weakest = max(1, self.scores[node * size : (node + 1) * size, -1].min())
        # A document that equals the weakest score may still win by its smaller id.
        return nodes[np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds >= weakest)]]

    def _visit(self, level: int, node: int, depth: int, nodes: np.ndarray) -> None:
        weights = self._weights(level, node)
        nodes = self._promising(level, node, depth, nodes, weights)
        if level > 1:
            if depth:
                depth, nodes = depth - 1, _below(nodes, len(self.documents[depth - 1]))
            for child in _below(np.array([node]), len(self.items[level - 1])) if len(nodes) else ():
                self._visit(level - 1, child, depth, nodes)
            return
        # The best document nodes come first, so that the others meet higher scores to beat.
        share = _FAN
        while len(nodes):
            near, nodes = nodes[:share], nodes[share:]
            for lower in range(depth - 1, -1, -1):
                near = self._promising(level, node, lower, _below(near, len(self.documents[lower])), weights)
                if not len(near):
                    break
            if len(near):
                self._score(node, near)
            if len(nodes):
                nodes = self._promising(level, node, depth, nodes, weights)
            share *= 2

    def _score(self, node: int, rows: np.ndarray) -> None:
        items = np.arange(node * _FAN, min((node + 1) * _FAN, len(self.items[0])))
        weights = np.stack([self._weights(0, item) for item in items], axis=1)
        scores, doc_ids = self.documents[0].take(rows).times(weights), self.batch_ids[rows]
        for item, column in zip(items, scores.T):
            better = column >= max(1, self.scores[item, -1])
            if better.any():
                joined = np.concatenate((self.scores[item], column[better]))
                ids = np.concatenate((self.doc_ids[item], doc_ids[better]))
                best = np.lexsort((ids, -joined))[: self.k]
                self.scores[item], self.doc_ids[item] = joined[best], ids[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, document id and score of every result."""
        item, place = np.nonzero(self.scores)
        return self.order[item], self.doc_ids[item, place], self.scores[item, place]


def _count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's length and its counts of the vocabulary's terms, as a written table."""
    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    fields = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py() or b"")
                ids, times = np.unique(np.fromiter(map(known, words, repeat(-1)), np.int32, len(words)), return_counts=True)
                unknown = int(len(ids) > 0 and ids[0] < 0)
                lengths.append(len(words))
                terms.append(ids[unknown:])
                counts.append(times[unknown:].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, fields[2].type), pa.array(counts, fields[3].type)], schema=fields
            )

    folder = work_dir(documents.sparkSession, "term-counts")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(count, schema).write.parquet(folder)
    return documents.sparkSession.read.schema(schema).parquet(folder)


def _search_block(documents: DataFrame, items: dict[int, Counter], k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    counted = _count_terms(documents, vocabulary)
    total = counted.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    n_documents, n_terms = total["documents"], max(1, total["terms"] or 0)
    term_weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        term_weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))

    rows = [sorted((vocabulary[term], n) for term, n in counts.items()) for counts in items.values()]
    flat = np.array([pair for row in rows for pair in row], np.int64)
    item_rows = Rows(flat[:, 0], flat[:, 1], np.concatenate(([0], np.cumsum([len(row) for row in rows]))))
    item_ids = np.array(list(items), np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((item_rows, item_ids, term_weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_rows, item_ids, term_weights = shared.value
        best = Search(item_rows, len(term_weights), k)
        for batch in batches:
            doc_ids, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            terms, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            held = np.diff(batch.column(2).offsets.to_numpy())
            dampened = 12 * (75 + 25 * lengths * n_documents // n_terms)
            values = term_weights[terms] * (1_000_000_000 * counts // (1000 * counts + np.repeat(dampened, held)))
            if len(terms):
                some = held > 0
                best.add(doc_ids[some], Rows(terms, values, np.concatenate(([0], np.cumsum(held[some])))))
        item, doc_id, score = best.found()
        yield pa.RecordBatch.from_pydict({"item_id": item_ids[item], "doc_id": doc_id, "score": score})

    found = counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of each item: ``(item_id, rank, doc_id, score)``, best first, ties by ``doc_id``.

    ``documents`` need an integer ``doc_id`` and a ``text``, ``items`` an integer
    ``item_id`` and a ``text``; other columns are ignored. Null and empty texts
    have no terms. Every row of ``documents`` is a document, also if it repeats
    another; one without an id counts in the statistics, but is not returned.
    Equal items count once; different texts with one ``item_id`` are one item, and items without an id are left
    out. Items that share no term with any document have no rows.
    """
    spark = documents.sparkSession
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    asked = asked.where("text IS NOT NULL").distinct()
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    found = []
    for block in range(blocks):
        held: dict[int, Counter] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            held.setdefault(item_id, Counter()).update(terms_of(bytes(text)))
        held = {item_id: terms for item_id, terms in sorted(held.items()) if terms}
        if held:
            found.append(_search_block(documents, held, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
