"""Operators with exact results, against brute force or the libraries that define them."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tidepool.llm import bytepairs, digests, neighbours, packing, personal, pieces, simhash, urls

DOCS = "doc_id long, text string, source string"


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints():
    for text in ["", " \n", "One", "A b\tc d", "a b c d e É É É", "x y z " * 50]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("block", [1 << 16, 50])
def test_links_reach_every_near_fingerprint(spark, block):
    """A dense cluster, chains and far singles; also where crowded keys are split into blocks."""
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    fps = {centre} | {rng.getrandbits(64) for _ in range(300)}
    for _ in range(400):
        fps.add(rng.choice(sorted(fps)) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    fps |= {centre ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    fps = sorted(fps)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(f,) for f in signed], "fp long"), 4, block=block).collect()

    def groups(pairs):
        root = {f: f for f in fps}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        found = {}
        for f in fps:
            found.setdefault(find(f), set()).add(f)
        return sorted(map(sorted, found.values()))

    near = [(a, b) for i, a in enumerate(fps) for b in fps[i + 1 :] if (a ^ b).bit_count() <= 4]
    linked = [(r["src"] % (1 << 64), r["dst"] % (1 << 64)) for r in links]
    assert all((a ^ b).bit_count() <= 4 for a, b in linked)
    assert groups(linked) == groups(near)


def random_text(rng, letters):
    return "".join(rng.choice(letters) for _ in range(rng.randint(0, 30)))


def test_pieces_equal_the_library_and_cover_the_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    mapped = sentencepiece.sentencepiece_model_pb2.ModelProto()
    mapped.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    rules = mapped.normalizer_spec
    full = sentencepiece.sentencepiece_model_pb2.ModelProto()
    full.ParseFromString(model)
    full.normalizer_spec.CopyFrom(rules)
    full.normalizer_spec.remove_extra_whitespaces = True
    rng, letters = random.Random(5), [*"ab  \n\t▁éß１ﬁ²①ＡＢが゙가한😀½…", "é", "<s>", "<0x41>"]
    for content in (model, full.SerializeToString()):
        encoder, library = pieces.PieceEncoder(content), sentencepiece.SentencePieceProcessor(model_proto=content)
        for _ in range(1500):
            text = random_text(rng, letters)
            ids, starts, ends = encoder.encode(text)
            assert ids.tolist() == library.encode(text)
            assert encoder.decode(ids) == library.decode(ids.tolist())
            if content is model and text:
                assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] <= ends[:-1]).all()


def test_byte_pair_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, library, rng = bytepairs.text_encoder(path), Tokenizer.from_file(path), random.Random(6)
    for _ in range(3000):
        text = random_text(rng, [*"ab  \t\n.'s12é가😀　", "<|endoftext|>", " word", "'re"])
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    text = "before" + " " * 1_100_000 + "after"
    assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("mixture", [None, {"a": 0.5, "c": 0.1}])
def test_packing_places_each_token_once(spark, mixture):
    rng = random.Random(7)
    rows = [(i, "word " * rng.choice([0, 3, 40, 900]), rng.choice(["a", "a", "b", "c", None])) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(docs, path, mixture=mixture, length=128).toPandas()
    packed = packed.sort_values(["doc_id", "start"])
    assert (packed["start"] == packed.groupby("doc_id")["length"].cumsum() - packed["length"]).all()
    assert (packed.groupby("doc_id")["length"].sum() == packed.groupby("doc_id")["doc_tokens"].first()).all()
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed["offset"] == packed.groupby("sequence_id")["length"].cumsum() - packed["length"]).all()
    filled = packed.groupby("sequence_id")["length"].sum()
    assert filled.index.tolist() == list(range(len(filled))) and (filled.iloc[:-1] == 128).all()
    encode, texts = bytepairs.text_encoder(path), {i: t for i, t, _ in rows}
    for p in packed.itertuples():
        ids = encode(texts[p.doc_id]) + bytes(4)
        assert zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) == p.ids_crc32
    if mixture:
        source = {i: s for i, _, s in rows}
        early = packed[packed["sequence_id"].between(1, 5)]
        share = early[early["doc_id"].map(source) == "a"]["length"].sum() / early["length"].sum()
        expected = 0.5 / (0.6 + sum(s for s in _corpus_shares(packed, source, ("b", None))))
        assert abs(share - expected) < 0.03


def test_the_corpus_is_packed_into_sequences_of_ids(spark):
    rng = random.Random(11)
    rows = [(i or None, "some words " * rng.choice([0, 3, 40, 2000]), rng.choice(["a", "b", None])) for i in range(300)]
    sequences = corpus_pipeline.pack(spark, spark.createDataFrame(rows, DOCS).repartition(4), "").collect()
    sequences.sort(key=lambda s: s["sequence_id"])
    assert [s["sequence_id"] for s in sequences] == list(range(len(sequences))) and len(sequences) > 256
    assert all(s["tokens"] == 1024 for s in sequences[:-1])
    packed = []
    for s in sequences:
        ids, at = s["ids"], 0
        for p in s["pieces"]:
            assert p["offset"] == at
            at += p["length"]
            packed.append((p["doc_id"] or 0, p["start"], ids[4 * p["offset"] : 4 * at]))
        assert at == s["tokens"] and not any(ids[4 * at :])
        assert len(ids) == 4 * (at if at.bit_count() == 1 else 1024)
    encode = bytepairs.text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = dict.fromkeys(range(300), b"")
    for doc_id, _, ids in sorted(packed):
        found[doc_id] += ids
    assert found == {i or 0: encode(text) + bytes(4) for i, text, _ in rows}


def test_large_ids_are_packed_whole(spark):
    """Ids of two and of four bytes in one sequence."""
    docs = spark.createDataFrame([(1, "5,6,7", "a"), (2, "70000,8", "a"), (3, "65535", "a"), (4, "65536", "b")], DOCS)
    tokens = packing.tokenize(docs, lambda: lambda text: np.array(text.split(","), "<u4").tobytes())
    sequences = packing.pack_tokens(tokens, length=5).orderBy("sequence_id").collect()
    ids = [np.frombuffer(s["ids"], "<u4") for s in sequences]
    found = {}
    for s, row in zip(sequences, ids):
        for p in s["pieces"]:
            found.setdefault(p["doc_id"], {})[p["start"]] = row[p["offset"] : p["offset"] + p["length"]].tolist()
    whole = {i: sum((part for _, part in sorted(parts.items())), []) for i, parts in found.items()}
    assert whole == {1: [5, 6, 7, 0], 2: [70000, 8, 0], 3: [65535, 0], 4: [65536, 0]}


def _corpus_shares(packed, source, names):
    sizes = packed.groupby(packed["doc_id"].map(source).fillna("-"))["length"].sum()
    return [sizes[n or "-"] / sizes.sum() for n in names]


def test_personal_data_patterns():
    """Random strings of the characters that the patterns use; the numbers are made up."""

    def plain(text):
        yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(x) <= 255 for x in m[0].split(".")):
                yield "ip", *m.span()
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and personal.luhn(digits):
                yield "card", *m.span()
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                yield "phone", *m.span()

    rng, letters = random.Random(2), [*"aB1234567890..--@@ +()_%é", "4111 1111 1111 1111", "1.2.3.4", "+49 (30) 1234-5678", "a@b.co"]
    for _ in range(8000):
        text = random_text(rng, letters)
        assert personal.pattern_spans(text)[0] == list(plain(text))


def test_labelers_are_weighed_and_loose_spans_found(spark):
    """Made-up contact lines; order numbers have the form of phone numbers."""
    rows = [(i, f"please call my phone ({200 + i % 700}) 555-{1000 + i} today", None) for i in range(60)]
    rows += [(100 + i, f"mail jane{i} at example dot com now", None) for i in range(60)]
    rows += [(200 + i, f"order number={300 + i % 600}-555-{2000 + i}=done", None) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: r for r in personal.find_personal_data(docs, personal.fit_span_model(docs)).collect()}
    assert all(not r["base"] for r in found.values())
    assert sum(len(found[i]["found"]) for i in range(60)) >= 55
    assert sum(len(found[i]["found"]) for i in range(200, 260)) <= 5


def test_short_cards_and_phones_of_other_countries(spark):
    """All numbers are made up or the card networks' own test numbers."""
    wanted = {
        1: "3782 822463 10005", 2: "30569309025904", 3: "01 23 45 67 89", 4: "030 1234567", 5: "(0171) 1234567",
        6: "612 345 678", 7: "+1 (826) 555-4081",
    }
    rows = [(i, f"so {value} it is", None) for i, value in wanted.items() if i < 7]
    # The address makes the international number too long for its pattern.
    rows += [(7, f"so {wanted[7]} 190.137.223.204 it is", None)]
    rows += [(8, "on 01.02.2024 12:30 at 1700000000004 the id 612345678 stood", None)]
    for i in range(100, 160):
        rows += [(i, f"so +49 30 55{i}{i} it is, 4111 1111 1111 1111 too, not 4111 1111 1111 1{i}", None)]
    docs = spark.createDataFrame(rows, DOCS)
    texts = {i: text for i, text, _ in rows}
    for r in personal.find_personal_data(docs, personal.fit_span_model(docs)).where("doc_id < 100").collect():
        added = [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["found"] if s not in r["base"]]
        assert added == [wanted[r["doc_id"]]] if r["doc_id"] in wanted else not added


def test_digests(spark):
    texts = {1: "", 2: "the cat sat on the mat " * 30, 3: "quite other words stand here, " * 25, 4: "the cat sat on the mat " * 29 + "!"}
    rows = {r["doc_id"]: r for r in digests.compare_with_next(spark.createDataFrame([(*i, "a") for i in texts.items()], DOCS)).collect()}
    for doc_id, text in texts.items():
        following = texts[doc_id - 1 if doc_id > 1 else 4]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[doc_id]["fingerprint"] == digests.text_digest(text)
        assert rows[doc_id]["edited_fingerprint"] == digests.text_digest(edited)
    one, two, four = (digests.text_digest(texts[i]) for i in (3, 2, 4))
    assert digests.likeness(two, two) == 1 and digests.likeness(two, four) > digests.likeness(two, one)


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, (2000, 1))
    vectors[500:900] = vectors[500]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15), (5060, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    usable = neighbours.usable_vectors(table, "vec_id", "embedding")
    assert usable.count() == 2000
    found = neighbours.nearest(usable, usable.where("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for query, mine in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort([np.arange(2000), -scores.round(9)])[:20]) & set(mine["vec_id"]))
        assert mine.sort_values("rank")["score"].is_monotonic_decreasing and query not in set(mine["vec_id"])
    assert hits / (20 * 100) >= 0.9
    assert neighbours.nearest(usable.limit(0), usable.limit(0)).count() == 0


def test_url_rules_and_trees(spark):
    rules = [urls.Rule("com", "/", urls.ALLOW), urls.Rule("a.com", "/x/", urls.BLOCK), urls.Rule("w.a.com", "/x/", urls.ALLOW)]
    given = [
        (1, "http://B.com/q?u=1", "b.com", "/q", "com/"), (2, "https://v.A.com/x/1#t", "v.a.com", "/x/1", "a.com/x/"),
        (3, "http://w.a.com/x/", "w.a.com", "/x/", "w.a.com/x/"), (4, "http://ba.com/x/", "ba.com", "/x/", "com/"),
        (5, "http://b.com", "b.com", "", None), (6, None, "", "", None), (7, "no scheme", "", "", None), (8, "a\nb://C.org?x", "c.org", "", None),
    ]
    pages = spark.createDataFrame([g[:2] for g in given], "page_id long, url string")
    rows = urls.judge_urls(pages, rules, urls.fit_url_model(pages, rules)).orderBy("page_id").collect()
    assert [(r["page_id"], r["host"], r["path"], r["rule"]) for r in rows] == [(g[0], *g[2:]) for g in given]
    assert {r["verdict"] for r in rows} <= {"allow", "block"} and rows[1]["verdict"] == "block"
    assert urls.judge_urls(pages.limit(0), rules, urls.fit_url_model(pages.limit(0), rules)).count() == 0
