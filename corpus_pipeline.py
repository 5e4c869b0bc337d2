"""From raw documents to packed training sequences: filter, deduplicate, cover secrets, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import corpus, fingerprints, packing, queries, secret_spans
from cohortlens.plans.storage import run_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model scores below one half."""
    model = queries.toxicity_model(docs, corpus.read(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality model scores one half or more."""
    model = queries.quality_model(docs, corpus.read(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose three-word fingerprints lie within three bits."""
    return fingerprints.keep_one(docs, shingle_words=3, max_distance=3)


def cover_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a marker, and count the characters anew."""
    covered = docs.withColumn("text", secret_spans.redact(F.col("text")))
    return covered.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, corpus.tokenizer_file(queries.PACKING_TOKENIZER), queries.PACKING_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", cover_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents in ``folder``; each stage's table is written and read again."""
    docs = corpus.read(spark, folder, "documents")
    out = run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), f"{out}/{name}")
    return docs
