"""Clean a document table and turn it into token ids, stage by stage.

Each stage takes the documents that the one before kept. All but the last
return the columns of the documents table; the last returns each document's
token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe, decontamination, language, near_duplicates, toxicity
from eventlens.llm.jobs import held_out
from eventlens.sources.sinks import materialise


# Least closeness to a language of a long text. Held-out documents lie at 0.4 to 0.9, long runs of random letters near
# 0.2 and scripts that no profile has at 0. A shorter text has fewer n-grams, whose ranks say less, so less is asked of
# it: half as much at HALF_CHARS characters.
LEAST_CLOSENESS = 0.25
HALF_CHARS = 4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose text is far from every learned language.

    Where no document names its language, all with a letter stay.
    """
    profiles = language.learn_profiles(docs.where(~held_out()))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, profiles)
    least = LEAST_CLOSENESS * F.length("text") / (F.length("text") + HALF_CHARS)
    far = F.col("lang_pred").isin(profiles.complete()) & (F.col("lang_score") < least)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~far).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labelled documents not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    machine = toxicity.learn_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(docs, machine) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    groups = near_duplicates.ngram_jaccard_join(docs)
    gone = groups.where("group_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    gone = decontamination.find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs, ranks)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written once and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, sf_dir), "corpus-pipeline", name.replace(" ", "-"))
    return docs
