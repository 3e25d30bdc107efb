"""Shared passages against plain Python sets of n-grams."""

import random
import re

import pytest

from tidepool.llm import overlap

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_overlaps(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item))
        size = min(window, len(own))
        ngrams = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in ngrams:
                hit |= set(range(i, i + size))
                found |= {item_id} - {None}
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("max_broadcast", [1_000_000, 7])
def test_overlaps_equal_plain_search(spark, max_broadcast):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "B", "c.", "É", "é", "(d)", "7", "\U0001f600x"]) for _ in range(n))
    items = [(i, some(rng.randint(0, 9))) for i in range(12)] + [(3, "a b"), (None, "q r"), (20, None), (21, ""), (21, "")]
    texts = [some(rng.randint(0, 60)) for _ in range(40)] + [None, "", " .", "Q  r", "a", items[5][1]]
    texts += texts[:5]
    docs = spark.createDataFrame([(i % 43, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, hash string, n_words int")
    benchmark = spark.createDataFrame([(i, t, "y") for i, t in items], "item_id long, text string, start string")
    found = overlap.find_overlaps(docs, benchmark, 4, max_broadcast)
    assert found.columns == ["doc_id", "text", "hash", "n_words", "hit_words", "item_ids"]
    got = sorted((r["doc_id"], r["text"] or "", r["n_words"], r["hit_words"], r["item_ids"]) for r in found.collect())
    assert got == sorted((i % 43, t or "", *plain_overlaps(t, items, 4)) for i, t in enumerate(texts))


def test_removal(spark):
    items = spark.createDataFrame([(1, "one two three"), (2, "Zürich")], "item_id int, text string")
    texts = ["(Start: One, TWO three; end.)", "clean text", None, "one two  three", "x zürich y", "x ZüRICH y"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = overlap.find_overlaps(docs, items, 3)
    spans = {r["doc_id"]: r["text"] for r in overlap.remove_spans(found).collect()}
    assert spans == {0: "(Start: end.)", 1: "clean text", 2: None, 3: "", 4: "x y", 5: "x y"}
    assert sorted(r["doc_id"] for r in overlap.remove_documents(found).collect()) == [1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in overlap.find_overlaps(docs, none).collect()] == [(1, "a b", 2, [], [])]
    assert overlap.find_overlaps(docs.limit(0), none).count() == 0
