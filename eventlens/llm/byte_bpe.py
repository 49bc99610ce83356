"""Byte-level BPE encoding of texts of any length, and decoding.

A long text is cut into overlapping chunks that are pre-tokenised in parallel.
Where the pre-token boundaries of two neighbours agree, they agree from there
on, so the text can be cut there without changing a token; the pieces are then
encoded on their own. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.sources.sinks import materialise

# Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern looks at most this many characters past the end of a pre-token.
LOOKAHEAD = 3


def read_ranks(path: str) -> bytes:
    """Content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


def _parse(ranks: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@cache
def _encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks=_parse(ranks))


@cache
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _parse(ranks).items()}


def _boundaries(step: int, overlap: int):
    """Pre-token boundaries of a chunk near its begin (``head``) and in the overlap with the next (``tail``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pattern = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for number, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                at = np.array([m.start() for m in pattern.finditer(text)], np.int64)
                heads.append(at[at < overlap] + number * step)
                tails.append(at[(at >= step) & (at <= len(text) - LOOKAHEAD)] + number * step)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(heads, pa.list_(pa.int64())),
                 pa.array(tails, pa.list_(pa.int64()))], ["row", "chunk", "head", "tail"])
    return run


def cut_texts(texts: DataFrame, step: int, overlap: int) -> DataFrame:
    """Pieces (row, piece, text) of the texts (row, text), cut at pre-token boundaries only.

    A text in which two neighbouring chunks never agree, such as one endless
    word, stays one piece.
    """
    last = F.greatest(F.ceil((F.length("text") - overlap) / F.lit(step)).cast("int") - 1, F.lit(0))
    chunks = texts.select("row", F.explode(F.sequence(F.lit(0), last)).alias("chunk"), "text").select(
        "row", "chunk", F.substring("text", F.col("chunk") * step + 1, F.lit(step + overlap)).alias("text"))
    found = chunks.mapInArrow(_boundaries(step, overlap), "row long, chunk int, head array<long>, tail array<long>")
    by_chunk = Window.partitionBy("row").orderBy("chunk")
    agreed = F.array_min(F.array_intersect("tail", F.lead("head").over(by_chunk)))
    cuts = (found.withColumn("cut", agreed).groupBy("row")
            .agg(F.array_sort(F.collect_list("cut")).alias("cuts"), F.max("chunk").alias("wanted"))
            .select("row", F.when(F.size("cuts") == F.col("wanted"), F.col("cuts"))
                    .otherwise(F.array().cast("array<bigint>")).alias("cuts")))
    begins = F.concat(F.array(F.lit(0).cast("long")), "cuts")
    return (texts.join(cuts, "row").select("row", "text", "cuts", F.posexplode(begins).alias("piece", "begin"))
            .select("row", "piece", F.substring(
                "text", (F.col("begin") + 1).cast("int"),
                (F.coalesce(F.get("cuts", F.col("piece")), F.length("text")) - F.col("begin")).cast("int")).alias("text")))


def _encode(text: Column, ranks) -> Column:
    @F.pandas_udf("binary")
    def encode(texts):
        import pandas as pd
        encoding = _encoding(ranks.value)
        return pd.Series([encoding.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes() for t in texts],
                         dtype=object)

    return encode(text)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     step: int = 50_000, overlap: int = 1_000) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``, little-endian unsigned 32-bit integers.

    The ids are those of encoding the text at once, without special tokens.
    Texts of more than ``step + overlap`` characters are encoded in pieces. A
    null or empty text has no ids (an empty value). One row is returned per
    input row, also where ids repeat or are null; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > step + overlap
    short = texts.where(~is_long).select(id_col, _encode(F.col("text"), shared).alias("ids"))
    long = materialise(spark, texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    if long.isEmpty():
        return short
    pieces = cut_texts(long.select("row", "text"), step, overlap).select(
        "row", F.struct("piece", F.hex(_encode(F.col("text"), shared)).alias("ids")).alias("part"))
    whole = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["ids"]), ""))
    joined = long.select("row", id_col).join(pieces.groupBy("row").agg(whole.alias("ids")), "row")
    return short.unionByName(joined.select(id_col, "ids"))


def decode_ids(docs: DataFrame, ranks: bytes, ids_col: str = "ids") -> Column:
    """Column of the bytes that the ids of ``ids_col`` stand for; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(ids):
        import pandas as pd
        token = _token_bytes(shared.value).__getitem__
        return pd.Series([None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids],
                         dtype=object)

    return decode(F.col(ids_col))
