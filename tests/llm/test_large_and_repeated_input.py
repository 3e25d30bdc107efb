"""Very many spans in a text, very many host suffixes, and tables whose rows repeat."""

import time

import numpy as np

from tidepool.llm import neighbours, packing, personal, urls
from tidepool.llm.terms import WordHashes


def test_time_grows_with_the_spans_of_a_text():
    """A made-up contact list of several megabytes; comparing all pairs of its spans would take hours."""
    text = "".join(f"Call 555-{i % 900 + 100}-{i % 9000 + 1000} or write to user{i}@mail.example.org\n" for i in range(60_000))
    model = personal.SpanModel(np.append(np.zeros(1 << 20), 5.0))
    began = time.monotonic()
    base, found = personal.personal_spans(text, model, personal.WordHashes())
    assert time.monotonic() - began < 60
    assert len(base) == 60_000 and len(found) == 120_000


def test_taken_stretches():
    taken = personal._Taken([("ip", 5, 9), ("phone", 7, 12), ("card", 20, 30)])
    free = [(a, b) for a in range(32) for b in range(a + 1, 33) if taken.is_free(a, b)]
    assert free == [(a, b) for a in range(32) for b in range(a + 1, 33) if (b <= 5 or a >= 12) and (b <= 20 or a >= 30)]
    taken.add(14, 16)
    assert not taken.is_free(15, 18) and taken.is_free(12, 14) and taken.is_free(16, 20)


def test_repeated_vectors_take_no_places(spark):
    vectors = np.random.default_rng(8).normal(size=(100, 8))
    once = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    results = []
    for table in (once, once.unionByName(once).unionByName(once).unionByName(once)):
        usable = neighbours.usable_vectors(table, "vec_id", "embedding")
        results.append(sorted(map(tuple, neighbours.nearest(usable, usable.where("vec_id % 20 = 0"), 20).collect())))
    assert len(results[0]) == 5 * 20
    assert [r[:2] for r in results[1]] == [r[:2] for r in results[0]]


def test_every_host_suffix_has_its_own_rate(spark):
    rules = [urls.Rule("com", "/", urls.ALLOW), urls.Rule("com", "/bad/", urls.BLOCK)]
    pages = [(i, f"http://h.site{i % 5000}.com/{'bad/' if i % 5000 < 2500 else ''}{i}", "x") for i in range(15_000)]
    table = spark.createDataFrame([*pages, *pages[:1]], "page_id long, url string, suffix string")
    model = urls.fit_url_model(table, rules, max_rows=500, trees=2)
    rates = {r["suffix"]: r["rate"] for r in model.rates.collect()}
    assert len(rates) == 5000
    assert rates["site7.com"] == 4 / 5 and rates["site4000.com"] == 1 / 5
    judged = urls.judge_urls(table, rules, model)
    assert judged.count() == 15_001 and judged.where("verdict = 'block'").count() == 7501


def test_small_sources_keep_their_share_of_every_stretch(spark):
    """Forty sources, each below one token in a sequence, come one after the other in the input and evenly in the output."""
    rows = [(i, "word " * (3 + i % 5), f"s{i // 20:02}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(4, "doc_id")
    packed = packing.pack_documents(docs, length=16).toPandas()
    assert (packed.groupby("doc_id")["length"].sum() == packed.groupby("doc_id")["doc_tokens"].first()).all()
    assert (packed.groupby("sequence_id")["length"].sum().iloc[:-1] == 16).all()
    tenth = packed["sequence_id"] * 10 // (packed["sequence_id"].max() + 1)
    spread = packed.groupby([packed["doc_id"] // 20, tenth])["length"].sum()
    assert len(spread) == 400 and spread.max() <= 40 and spread.min() >= 2


def test_a_repeated_footer_does_not_fill_the_training_sample(spark):
    """Made-up contacts: one footer on every page, and few phone numbers of another form."""
    texts = ["Contact: ann at example dot org"] * 500 + [f"Phone: 415-555-01{i:02}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal.fit_span_model(docs, max_spans=25)
    assert personal.personal_spans("Phone: 415-555-0177", model, WordHashes())[1] == [("phone", 7, 19)]
