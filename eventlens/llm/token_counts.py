"""Document lengths of flat token files that have no index.

A flat file is one run of fixed-width ids in which an end-of-document id
closes each document. Files are scanned in blocks by many tasks, each of which
searches its block for the end id; a running maximum over the blocks then
gives every block the document that reaches into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.sinks import materialise


def _scan(end_id: int, dtype: str):
    """Positions of the end id in each block, counted in ids from the begin of the file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        width = np.dtype(dtype).itemsize
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as f:
                    ids = np.frombuffer(f.read_at(row["bytes"], row["offset"]), dtype)
                ends = np.flatnonzero(ids == end_id) + row["offset"] // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["block"]], pa.int64()),
                     pa.array([row["offset"] // width + len(ids)]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "block", "until", "ends"])
    return run


def count_tokens(spark: SparkSession, path: str, end_id: int, dtype: str = "<u4",
                 block_ids: int = 4 << 20) -> DataFrame:
    """One row per document of the flat token files in folder ``path``.

    Returns ``path`` (the file), ``document`` (its number in the file, from
    0), ``start`` (its first id's place in the file) and ``n_tokens`` (its ids
    without the end id). Two end ids in a row enclose a document of no tokens.
    Ids after the last end id form a last document; an empty file has none. A
    file whose size is not a multiple of the id's width is refused.

    Files are listed by Spark and read in ranges of ``block_ids`` ids, so one
    file of any size is shared by many tasks.
    """
    width = np.dtype(dtype).itemsize
    block_bytes = block_ids * width
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    odd = F.raise_error(F.concat(F.lit("not a whole number of ids: "), F.col("path")))
    files = files.withColumn("length", F.when(F.col("length") % width == 0, F.col("length")).otherwise(odd))
    blocks = (files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / F.lit(block_bytes))))
        .alias("block")).withColumn("offset", F.col("block") * block_bytes)
        .withColumn("bytes", F.least(F.lit(block_bytes), F.col("length") - F.col("offset"))).drop("length"))
    found = materialise(spark, blocks.repartition("path", "block").mapInArrow(
        _scan(end_id, dtype), "path string, block long, until long, ends array<long>"), "token-counts")

    # What earlier blocks hand on is worked out over one small row a block.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("path")
    last = F.array_max("ends")
    handed_on = (found.select("path", "block", "until", F.size("ends").alias("n"), last.alias("end")).select(
        "path", "block", F.coalesce(F.max("end").over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("document"),
        F.coalesce(F.max("end").over(whole_file), F.lit(-1)).alias("last"), F.max("until").over(whole_file).alias("length")))
    ends = found.join(handed_on, ["path", "block"])
    # The last block also closes a document that no end id closes.
    open_end = (F.col("until") == F.col("length")) & (F.col("last") < F.col("length") - 1)
    ends = ends.withColumn("ends", F.when(open_end, F.concat("ends", F.array("length"))).otherwise(F.col("ends")))
    return (ends.select("path", "document", "before", "ends", F.posexplode("ends").alias("k", "end"))
            .withColumn("start", F.when(F.col("k") == 0, F.col("before")).otherwise(F.get("ends", F.col("k") - 1)) + 1)
            .select("path", (F.col("document") + F.col("k")).alias("document"), "start",
                    (F.col("end") - F.col("start")).alias("n_tokens")))


def write_flat_tokens(encoded: DataFrame, path: str, end_id: int, ids_col: str = "ids", dtype: str = "<u4") -> None:
    """Write documents' ids (little-endian unsigned 32-bit) as flat token files of ``dtype``, each closed by ``end_id``.

    Two bytes an id (``<u2``) hold vocabularies of up to 65,536 tokens.
    Spark's text writer copies the bytes of a value as they are, so the end
    id's bytes serve as its line separator. Null ids make an empty document.
    """
    separator = np.array(end_id, dtype).tobytes().decode("latin-1")

    @F.pandas_udf("binary")
    def packed(ids):
        import pandas as pd
        return pd.Series([np.frombuffer(x or b"", "<u4").astype(dtype).tobytes() for x in ids], dtype=object)

    (encoded.select(packed(ids_col).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(path))
