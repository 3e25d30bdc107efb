"""Jobs that apply the text and embedding operators to whole tables.

Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns one row per document, vector, page or
piece. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import digests, language, neighbours, overlap, packing, personal, pieces, quality, ranking, simhash, toxicity, urls
from tidepool.llm.labelled import fold

#: Host and path rules of the URL filter; the longest that fits decides.
URL_RULES = (
    urls.Rule("com", "/", urls.ALLOW),
    urls.Rule("example.com", "/en/", urls.BLOCK),
    urls.Rule("www.example.com", "/en/", urls.ALLOW),
    urls.Rule("net", "/es/", urls.BLOCK),
    urls.Rule("net", "/fr/", urls.BLOCK),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _listed(spans: str) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    documents = _table(spark, data_dir, "documents")
    found = personal.find_personal_data(documents, personal.fit_span_model(documents))
    counts = [_count_kind("base", kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, _sha256(_listed("base")).alias("base_sha256"), _listed("found").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = neighbours.usable_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    documents = _table(spark, data_dir, "documents")
    known = language.fit_languages(documents.where(fold("doc_id", 3) != 1))
    found = language.identify_languages(documents, known)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document and their decoded text, as digests; and how far the pieces' spans reach."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        encoded = pieces.encode_documents(_table(spark, data_dir, "documents"), file.read())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("source_bytes"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four fifths of the documents."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels.where(fold("doc_id", 5) != 0)))
    return _judged(scored, 0.3)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id among its near copies."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", simhash.hex_fingerprint("fp").alias("fingerprint"), "component_id")


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's digest is to that of a half-replaced copy and of the next document."""
    return digests.compare_with_next(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of each document lies in training sequences that all hold the corpus's mixture of sources."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or else by its looks."""
    pages = _table(spark, data_dir, "pages")
    return urls.judge_urls(pages, URL_RULES, urls.fit_url_model(pages, URL_RULES))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of four fifths of the documents."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels.where(fold("doc_id", 5) != 0)))
    return _judged(scored, 0.5)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best, by the terms that they share."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 20)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words or more that benchmark items hold too."""
    found = overlap.find_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(items).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = fold("doc_id", 5) == 0
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
