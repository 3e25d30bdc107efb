"""Ranked search against a plain scoring of all pairs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(documents, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_docs = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(total, 1)
            score = 0
            for t in terms(text):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += weight * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


@pytest.mark.parametrize(("k", "block_bytes"), [(20, 1 << 20), (3, 700)])
def test_ranking_equals_plain_scores(spark, k, block_bytes):
    rng = random.Random(k)
    words = [f"W{i}" for i in range(40)] + ["é", "É", "\U0001f600", "a", "A", "x-y", "."]
    text = lambda most: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, most)))
    documents = [(i, text(80)) for i in range(700)] + [(5000 + i, "w1 W2, w3") for i in range(40)]
    documents += [(9000, None), (9001, "- "), (None, "w1 w2"), *[(3, "w30 w31")] * 30, (9002, "w39 " * 5000)]
    items = [(i, text(25)) for i in range(70)] + [(100, None), (101, "?"), (102, "absent"), (103, "w39 w39 w30")]
    rng.shuffle(documents)
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id int, text string")
    got = ranking.rank_documents(docs, asked, k, block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranking(documents, items, k)


def test_bounds_spare_most_pairs():
    """Documents about other things are never scored one by one."""
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(50, 10, replace=False)) + 50 * (i % 20) for i in range(4000)]
    documents = ranking.Rows(np.concatenate(rows), np.full(40000, 7), np.arange(0, 40001, 10))
    search = ranking.Search(documents.take(np.arange(64)), 1000, 5)
    scored = []
    plain = search._score
    search._score = lambda node, near: (scored.append(len(near)), plain(node, near))
    search.add(np.arange(4000), documents)
    assert sum(scored) < 0.5 * 8 * 4000
    item, doc_id, score = search.found()
    assert {(i, i) for i in range(64)} <= set(zip(item.tolist(), doc_id.tolist()))


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert ranking.rank_documents(some.limit(0), asked).count() == 0
    assert ranking.rank_documents(some, asked.limit(0)).count() == 0
