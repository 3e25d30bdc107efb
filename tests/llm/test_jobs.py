"""The jobs over whole tables, against plain versions of what their columns say.

All texts, addresses, card and phone numbers are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from test_exact_results import plain_fingerprint
from test_ranking import plain_ranking
from tokenizers import Tokenizer

from tidepool.llm import queries

WORDS = "river stone maple cloud ember quiet garden signal harbor lantern meadow copper violet winter orchard".split()
ODD = [
    None, "", " \n\t", "!!", "É", "Write to ann@example.org or bob@mail.example.org, not @nobody.",
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.1, not 10.0.0.256 or 1.2.3.", "Call +44 (20) 7946-0958 or +1-2.",
    "İstanbul ﬁne \u00a0 wide\u3000space 😀 a\u0301",
]
ITEM = "maple maple stone river cloud ember quiet garden signal harbor lantern meadow"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    texts = [*ODD, *[" ".join(rng.choices(WORDS, k=rng.randint(5, 120))) + "." for _ in range(50)]]
    texts += [texts[20], texts[20] + " end", f"So: {ITEM.upper()}, yes."]
    ids = [3 * i + 1 for i in range(len(texts))]
    target = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{target}/{name}.parquet")

    save("documents", [(i, t, "en", f"s{i % 4}") for i, t in zip(ids, texts)], "doc_id long, text string, lang string, source string")
    save("labels", [(i, i % 2, int(i % 7 == 0)) for i in ids], "doc_id long, quality int, toxic int")
    save("benchmark", [(7, ITEM), (12, "unseen words"), (8, "cloud"), (9, None)], "item_id long, text string")
    pages = ["http://A.Example.com/en/x?q", "https://www.example.com/en/", "x://shop.net/es/1#a/b", "ftp://net", "nowhere.com/en/", None]
    save("pages", list(enumerate(pages)), "page_id long, url string")
    vectors = np.random.default_rng(2).normal(size=(90, 8)).astype("f4").tolist()
    save("embeddings", list(enumerate(vectors)), "vec_id long, embedding array<float>")
    return target, dict(zip(ids, texts)), vectors


def _rows(spark, job, folder):
    return [r.asDict() for r in job(spark, folder[0]).collect()]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _base_spans(text):
    number = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and _luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data(spark, folder):
    for row in _rows(spark, queries.personal_data, folder):
        spans = _base_spans(folder[1][row["doc_id"]] or "")
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert row["base_sha256"] == _sha(",".join(listed)) and {*listed} <= {*row["spans"].split(",")}
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")
        ]


def test_document_pieces(spark, folder):
    library = sentencepiece.SentencePieceProcessor(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in _rows(spark, queries.document_pieces, folder):
        ids = library.encode(folder[1][row["doc_id"]] or "")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), _sha(",".join(map(str, ids))))
        assert row["decoded_sha256"] == _sha(library.decode(ids))


def test_near_duplicate_groups(spark, folder):
    prints = {i: plain_fingerprint(t or "") for i, t in folder[1].items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    want = {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in _rows(spark, queries.near_duplicate_groups, folder)} == want


def test_document_digests(spark, folder):
    texts = {i: t or "" for i, t in folder[1].items()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    rows = _rows(spark, queries.document_digests, folder)
    by_text = {}
    for row in rows:
        text, other = texts[row["doc_id"]], texts[following[row["doc_id"]]]
        half = len(text) // 2
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == _sha(text[: len(text) - half] + other[:half])
        assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
    assert len(rows) == len(texts)


def test_packed_sequences(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(_rows(spark, queries.packed_sequences, folder), key=lambda r: (r["doc_id"], r["start"]))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in folder[1].items()}
    reached = dict.fromkeys(ids, 0)
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == reached[r["doc_id"]] and r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
        reached[r["doc_id"]] += r["length"]
    assert reached == {i: len(x) for i, x in ids.items()}


@pytest.mark.parametrize(
    ("job", "parts", "held", "threshold"),
    [(queries.document_quality, 5, 0, 0.3), (queries.document_toxicity, 5, 0, 0.5), (queries.document_languages, 3, 1, None)],
    ids=["quality", "toxicity", "language"],
)
def test_scores(spark, folder, job, parts, held, threshold):
    rows = _rows(spark, job, folder)
    assert sorted(r["doc_id"] for r in rows) == sorted(folder[1])
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == held) and 0 <= r["score"] <= 1
        if threshold:
            assert r["predicted"] == int(r["score"] >= threshold)
        else:
            assert r["lang_pred"] == ("en" if re.search(r"[^\W\d_]", folder[1][r["doc_id"]] or "") else "und")


def test_page_verdicts(spark, folder):
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in _rows(spark, queries.page_verdicts, folder)}
    assert got[0] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2] == ("shop.net", "/es/1", "net/es/", "block")
    assert [got[i][:3] for i in (3, 4, 5)] == [("net", "", None), ("", "", None), ("", "", None)]
    assert {v[3] for v in got.values()} <= {"allow", "block"}


def test_benchmark_overlaps(spark, folder):
    rows = {r["doc_id"]: r for r in _rows(spark, queries.benchmark_overlaps, folder)}
    last = rows[max(rows)]
    assert (last["n_words"], last["n_hit"], last["n_items"], last["contaminated"]) == (14, 12, 2, True)
    assert last["items_sha256"] == _sha("7,8")
    assert rows[1]["n_words"] == 0 and rows[1]["items_sha256"] == _sha("") and not rows[1]["contaminated"]


def test_nearest_vectors(spark, folder):
    vectors = np.array(folder[2], "f4").astype(float)
    scores, found = vectors @ vectors.T, 0
    rows = _rows(spark, queries.nearest_vectors, folder)
    assert len(rows) == 5 * 20
    for r in rows:
        others = np.delete(np.arange(len(vectors)), r["query_id"])
        best = others[np.argsort(-scores[r["query_id"], others], kind="stable")][:20]
        found += r["vec_id"] in best
        assert r["vec_id"] != r["query_id"] and abs(r["score"] - scores[r["query_id"], r["vec_id"]]) < 1e-9
    assert found >= 90


def test_ranked_documents(spark, folder):
    rows = _rows(spark, queries.ranked_documents, folder)
    items = [(7, ITEM), (12, "unseen words"), (8, "cloud"), (9, None)]
    got = sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in rows)
    assert got == plain_ranking(folder[1].items(), items, 20)
