"""The operators applied to whole corpus tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    best_fit,
    corpus,
    fingerprints,
    main_text,
    near_vectors,
    packing,
    phrases,
    quality,
    secret_spans,
    sentence_pieces,
    spelling,
    top_scores,
    toxicity,
    training,
    url_rules,
)
from cohortlens.llm.vectors import finite

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
WHOLE_END_ID = 0
#: One in so many of a document's words is misspelt on purpose, to see whether variants find their way back.
MISSPELT_ONE_IN = 199
#: Labelled documents that a classifier learns from at most.
TRAINING_ROWS = 20_000
PIECE_MODEL = "piece_bpe_32k.model"


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = corpus.read(spark, folder, "documents")
    pieces = packing.pack(docs, corpus.tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, uncut unless longer than 2048 tokens, in as few sequences as best-fit decreasing needs."""
    docs = corpus.read(spark, folder, "documents")
    pieces = best_fit.pack_whole(docs, corpus.tokenizer_file(PACKING_TOKENIZER), WHOLE_END_ID)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with its usual spelling, after some words have lost a letter."""
    return spelling.spelling_variants(corpus.read(spark, folder, "documents"), misspelt_one_in=MISSPELT_ONE_IN)


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return phrases.collocations(corpus.read(spark, folder, "documents"))


def encode_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of pieces, and digests of its ids and of the text decoded from them."""
    encoded = sentence_pieces.encode(corpus.read(spark, folder, "documents"), corpus.tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each kind, all their spans, and a digest of the pattern spans."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans.secret_spans(F.col("text")).alias("found"))
    pattern = F.filter("found", lambda s: s["kind"] != "entropy")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(pattern), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and the component of those within three bits."""
    found = fingerprints.near_duplicates(corpus.read(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", fingerprints.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.9 or more, its component, and whether it is the one to keep."""
    return near_vectors.near_vectors(corpus.read(spark, folder, "embeddings"), threshold=0.9)


def top_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring other embeddings of every hundredth one, by integer inner product of components x 1024."""
    vectors = corpus.read(spark, folder, "embeddings").select("vec_id", "embedding")
    usable = vectors.where(finite(F.col("embedding")))
    whole = usable.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)))
    return top_scores.top_scores(whole, whole.where(F.col("vec_id") % 100 == 0), k=10)


URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the URL rule that decides on it, and the verdict."""
    pages = corpus.read(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return pages.select("page_id", *url_rules.judge(pages, rules))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    pages = corpus.read(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from labelled documents outside the held-out fifth."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, corpus.read(spark, folder, "labels"))
    scored = docs.select("doc_id", corpus.held_out("doc_id", 5, 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on the spelling of all ``docs`` and on at most TRAINING_ROWS labelled ones."""
    rows = training.training_rows(docs, labels, "toxic", corpus.held_out("doc_id", 5, 0), TRAINING_ROWS)
    return toxicity.fit(docs.select("text"), rows)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from labelled documents outside the held-out third."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, corpus.read(spark, folder, "labels"))
    scored = docs.select("doc_id", corpus.held_out("doc_id", 3, 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit on at most TRAINING_ROWS labelled ones of ``docs``."""
    return quality.fit(training.training_rows(docs, labels, "quality", corpus.held_out("doc_id", 3, 1), TRAINING_ROWS))
