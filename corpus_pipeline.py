"""A corpus pipeline: from raw documents to packed training sequences.

Documents that look toxic go, then those shown to be in no known language; of each group of
near copies the one with the smallest doc_id stays; personal data are replaced
by their kind; what is left is tokenized and packed. Each stage reads what the
one before it wrote.

    run(spark, "/path/to/tables")

``/path/to/tables`` holds ``documents.parquet`` and ``labels.parquet``; the
folder named by TOKENIZER_DIR holds the tokenizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import language, packing, personal, simhash, toxicity
from tidepool.session import work_dir

#: A text is in a known language if that language explains so large a share of its n-grams.
LEAST_EXPLAINED = 0.5
#: A text with fewer n-grams is too short to show that no known language explains it.
LEAST_GRAMS = 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = toxicity.toxicity_column(spark, toxicity.fit_toxicity(docs, labels))
    return docs.where(score("text") < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names, or too short to tell; texts without letters go."""
    found = language.language_column(spark, language.fit_languages(docs))("text")
    explained = (found["score"] >= LEAST_EXPLAINED) | (found["n_grams"] < LEAST_GRAMS)
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & explained)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: one with the smallest doc_id, or with none if no row has any.

    Rows may repeat a doc_id or lack it, so they are told apart by a key of
    their own, which is written with them because it changes when made again.
    """
    folder = work_dir(spark, "keyed-documents")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    rows = keyed.select(F.col("row_key").alias("doc_id"), "text")
    groups = simhash.near_duplicates(rows, shingle_words=4, max_distance=4).withColumnRenamed("doc_id", "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
    first = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    copies = keyed.select("row_key").join(first.select("first.row_key"), "row_key", "left_anti")
    return keyed.join(copies, "row_key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    redacted = personal.redact(docs, personal.fit_span_model(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, each with the pieces of documents that it holds."""
    return packing.pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each on the written result of the one before it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
