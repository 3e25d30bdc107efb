"""Text classifiers on small corpora made up here, and all text operators on odd rows."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import digests, language, packing, personal, pieces, quality, simhash, toxicity
from tidepool.llm.labelled import fold, gather_features, labelled_rows

WORDS = {
    "en": "the river runs under old stone bridges while children watch small boats".split(),
    "de": "der fluss fliesst unter alten steinernen bruecken waehrend kinder schiffe zaehlen".split(),
    "fr": "la riviere coule sous les vieux ponts pendant que des enfants regardent".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, lang="en", n=30):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """300 made-up texts; every fifth insults somebody, every seventh is symbol noise."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(300):
        lang = rng.choice(sorted(WORDS))
        text, toxic, good = sentence(rng, lang), i % 5 == 0, i % 7 != 0
        if toxic:
            text += " you utter blockhead " + sentence(rng, lang, 5)
        if not good:
            text = text.replace(" ", " $$$ ")
        docs.append((i, text, lang, "a", len(text)))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("name", ["toxic", "quality"])
def test_classifiers_on_held_out_texts(corpus, name):
    docs, labels = corpus
    known = labels.where(fold("doc_id", 5) != 0)
    if name == "toxic":
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known))
    else:
        scored = quality.score_quality(docs, quality.fit_quality(docs, known))
    rows = scored.join(labels, "doc_id").where(fold("doc_id", 5) == 0).select("score", name).collect()
    right = sum((r["score"] >= 0.5) == bool(r[name]) for r in rows)
    assert len(rows) > 30 and right / len(rows) >= 0.95


def test_pairs_weigh_more_than_their_terms():
    """The two terms are harmless alone; only the product of their vectors can tell."""
    a, b, c = (np.array(x) for x in ([1], [2], [1, 2]))
    model = toxicity.fit_machine([a, b, c] * 60, np.array([0.0, 0.0, 1.0] * 60), epochs=60, vector_rate=0.3, vector_shrink=0.01)
    assert model.logit(c) > 0 > max(model.logit(a), model.logit(b))
    assert model.logit(c) > model.weights[[1, 2]].sum() + model.bias


def test_toxicity_is_fitted_outside_the_driver(spark):
    """The driver needs no more memory for many labelled documents than for few, and gets the same model."""
    text = "concat_ws(' ', transform(sequence(1, 500), x -> concat('w', x * (id % 7 + 1) % 900))) AS text"
    peaks = []
    for n in (100, 2_000):
        docs = spark.range(n).selectExpr("id AS doc_id", text)
        labels = spark.range(n).selectExpr("id AS doc_id", "int(id % 7 < 2) AS toxic")
        tracemalloc.start()
        fitted = toxicity.fit_toxicity(docs, labels)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] - peaks[0] < 2_000_000
    hashes = toxicity.WordHashes()
    rows = labelled_rows(docs, labels, "toxic", n)
    plain = toxicity.fit_machine(*gather_features(rows, lambda text: toxicity.text_terms(text, hashes)))
    assert fitted.bias == plain.bias and fitted.weights.any()
    assert (fitted.weights == plain.weights).all() and (fitted.vectors == plain.vectors).all()


def test_languages_of_held_out_texts(corpus):
    docs, _ = corpus
    known = language.fit_languages(docs.where(fold("doc_id", 3) != 1))
    rows = language.identify_languages(docs, known).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in rows)


def test_repeated_rows_count_once_in_samples(spark):
    docs = spark.createDataFrame([(1, "aa bb", "en", None, None)] * 50 + [(2, "cc", "en", None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, good int")
    buckets, given = gather_features(labelled_rows(docs, labels, "good", 10), lambda text: np.array([len(text)]))
    assert [b.tolist() for b in buckets] == [[5], [2]] and given.tolist() == [1, 0]
    rows = [(i, sentence(random.Random(i), "de"), "de", None, None) for i in range(20)]
    once, repeated = (language.fit_languages(spark.createDataFrame(r, SCHEMA), rows_per_language=15) for r in (rows, rows * 9))
    assert (once.rows == repeated.rows).all()


def odd_rows(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and a column named like a result."""
    rows = [
        (1, None, "en", "a", None), (2, "", None, None, 0), (3, " \n\t ", "en", "a", 4), (4, "x", "de", "b", 1),
        (5, "word, " * 60_000, "en", "a", 1), (6, "same text twice", "en", "a", 1), (6, "same text twice", "en", "a", 1),
        (7, "é😀　½", "fr", None, 3), (8, "9" * 50_000, "en", "a", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("taken")).withColumn("fp", F.lit(0))


def operators(spark, docs):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, 1, 0), (None, 1, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return {
        "toxicity": toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        "quality": quality.score_quality(docs, quality.fit_quality(docs, labels)),
        "language": language.identify_languages(docs, language.fit_languages(docs)),
        "simhash": simhash.near_duplicates(docs),
        "digests": digests.compare_with_next(docs),
        "personal": personal.find_personal_data(docs, personal.fit_span_model(docs)),
        "redacted": personal.redact(docs, personal.fit_span_model(docs)),
        "pieces": pieces.encode_documents(docs, model),
    }


def test_odd_rows_and_empty_tables(spark):
    docs = odd_rows(spark)
    for name, result in operators(spark, docs).items():
        assert result.count() == 9, name
    for name, result in operators(spark, docs.limit(0)).items():
        assert result.count() == 0, name
    found = {r["doc_id"]: r for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 8)] == ["und"] * 4
    packed = packing.pack_documents(docs)
    assert packed.where("doc_id IN (1, 2)").selectExpr("max(doc_tokens)", "count(*)").first() == (1, 2)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_languages_with_few_documents_and_short_texts_stay(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, "en"), "en", None, None) for i in range(30)]
    rows += [(30, " ".join(WORDS["fr"][:6]), "fr", None, None), (31, " ".join(WORDS["fr"][6:]), "fr", None, None)]
    # Made-up words, too few to judge and then enough.
    rows += [(32, "A.", None, None, None), (33, "Xyzzq", None, None, None), (34, "qxzvk wjjqp zzkxv " * 9, None, None, None)]
    kept = corpus_pipeline.drop_unknown_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(34))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(8)
    texts = [sentence(rng, lang, 60) for lang in ("en", "de", "fr", "en")]
    ids = [[3, 3, 5, None], [None, None, None], [None, None], [9]]
    rows = [(i, text, None, None, None) for text, group in zip(texts, ids) for i in group]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert sorted((r["text"], r["doc_id"] or 0) for r in kept) == sorted(zip(texts, [3, 0, 0, 9]))
