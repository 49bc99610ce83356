"""The corpus operators applied to the tables of a data folder.

Each job is ``job(spark, tables_dir) -> DataFrame`` over the whole tables
``documents``, ``labels``, ``embeddings``, ``benchmark`` and ``pages``.
Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (byte_bpe, decontamination, divergence, embeddings, language, near_duplicates, repeated_passages,
                           resampling, sharding, token_files, toxicity, warc)
from eventlens.session import checkpoint_dir, run_folder

# Every fifth document, by a checksum of its id, is kept out of training.
FOLDS = 5
SHARDS = 8
END_ID = 2
CAPTURE_DATE = "2026-01-01T00:00:00Z"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, group and number of links of every document, at five-word n-grams and a similarity of 0.8."""
    return near_duplicates.ngram_jaccard_join(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from profiles of the documents not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where(~held_out()))
    found = language.identify_language(docs.drop("lang"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of nearly equal bytes."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(sized, SHARDS, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    machine = toxicity.learn_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(docs, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9."""
    return embeddings.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage."""
    return decontamination.find_benchmark_passages(_table(spark, tables_dir, "documents"),
                                                   _table(spark, tables_dir, "benchmark"))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and assembled from them again, payloads as digests."""
    path = run_folder(_table(spark, tables_dir, "pages").sparkSession, "captures")
    warc.write_captures(_table(spark, tables_dir, "pages"), path, CAPTURE_DATE)
    page = lambda c: F.regexp_extract(c, "([^:]*)$", 1).cast("long")
    return warc.read_captures(spark, path, with_payload=False).select(
        page("capture_id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), page("response.refers_to").alias("refers_to"))


def document_token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written to a Parquet token table and read back: place, length and checksum of their ids."""
    docs = _table(spark, tables_dir, "documents")
    path = run_folder(spark, "token-table")
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        token_files.write_token_table(docs, path, f.read(), END_ID)
    return token_files.read_token_table(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def document_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), ranks)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_ids(encoded, ranks), 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for wording like that of the benchmark items; all documents with their scores."""
    return resampling.resample_towards(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
                                       percent=10, longest=1, seed=2024)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the terms that set each one apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that stand anywhere else too, kept words as a digest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
