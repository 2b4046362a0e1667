"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of `documents`; the last one returns the token ids of each piece
of each document and where it lies in the training sequences. Each stage's result is stored as
Parquet in the cluster's shared folder, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import jaccard_join, line_quality, packing, secret_scan, source_mixing
from encore.llm.jobs import tokenizer_file
from encore.sources.tables import read_table
from encore.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose lines read like junk."""
    model = line_quality.train(docs, read_table(spark, tables_dir, "labels"))
    scored = line_quality.score_documents(docs, model, "_quality")
    return scored.where(F.col("_quality") >= line_quality.LEAST_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near-duplicate documents, keep the one with the smallest id."""
    return jaccard_join.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts and count the characters anew."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def even_out_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, token ids included.

    A document that the mixing repeats comes back in a later pass over the corpus, never in the same sequence.
    """
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True, by_pass=True)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", even_out_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_").lower())
    return docs
