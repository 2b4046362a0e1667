"""Corpus jobs over landed tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    centroid_clusters,
    jaccard_join,
    line_quality,
    nearest_vectors,
    ngram_model,
    packing,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mixing,
    spelling_variants,
    surrogates,
    url_rules,
)
from encore.sources.tables import read_table

#: Example page rules: (host, path, action).
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the spans of known forms, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    line = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.array_join(F.transform(F.filter("secrets", lambda s: s["kind"] != "entropy"), line), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.KINDS[:3]],
                        F.sha2(known, 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", line), ",").alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and the verdict of the learned rules."""
    judged = quality_rules.judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                           read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the held-out labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_quality.train(docs, read_table(spark, tables_dir, "labels"))
    return line_quality.score_documents(docs, model).select(
        "doc_id", line_quality.held_out().alias("held_out"), "score",
        (F.col("score") >= line_quality.LEAST_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every use of every document in a training run that evens out its sources."""
    mixed = source_mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "epoch", "block", "place")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return jaccard_join.document_groups(read_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors.nearest_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data. `spark.encore.surrogateKey` sets the secret key."""
    key = spark.conf.get("spark.encore.surrogateKey", "encore")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats text found elsewhere, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.repeated_passages(docs).select(
        "doc_id", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    whole = docs.select("doc_id", F.length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("whole"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a language model of nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 10 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = ngram_model.train(docs.where(~F.col("held_out")))
    return ngram_model.score_texts(docs, model, "doc_id", "held_out").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents, into which slips were put, with the form it is a misspelling of."""
    docs = read_table(spark, tables_dir, "documents")
    return spelling_variants.spelling_variants(spelling_variants.count_words(docs, slips=spelling_variants.SLIPS))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, of 40."""
    return centroid_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
