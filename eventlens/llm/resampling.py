"""Importance resampling: draw the documents whose wording is most like a target corpus.

Words come from the tokenizers library's regex split, without a trained
model. Runs of consecutive words are hashed into buckets; a bucket gains by
how much more of the target than of the documents falls into it, and a
document weighs the mean gain of its runs. Random noise that depends on the
document's id alone turns the heaviest documents into a weighted draw without
replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.keys import global_rank
from eventlens.sources.sinks import materialise

# Everything between two words: all of ASCII but digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_gap = re.compile(GAP)
# Characters split into words at a time, and remembered strings of a task.
BLOCK = 1 << 20
REMEMBERED = 1 << 19


@cache
def _split():
    from tokenizers import Regex, pre_tokenizers
    return pre_tokenizers.Split(Regex(GAP), "removed")


class _Spans(dict):
    """Offsets of the words in a stretch without blanks; a stretch seen before is not split again."""

    def __missing__(self, stretch: str) -> list[tuple[int, int]]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[stretch] = [span for _, span in _split().pre_tokenize_str(stretch)]
        return found


class _Buckets(dict):
    """Bucket of a run of words, given as it stands in the text."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, run: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[run] = crc32(_gap.sub(" ", run).encode()) % self.buckets
        return found


def word_spans(text: str, known: _Spans) -> list[tuple[int, int]]:
    """Begin and end of every word of an ASCII-lower-cased text."""
    spans, at = [], 0
    for stretch in text.split(" "):
        for begin, end in known[stretch]:
            spans.append((at + begin, at + end))
        at += len(stretch) + 1
    return spans


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that cut no word."""
    at = 0
    while at < len(text):
        gap = _gap.search(text, at + BLOCK)
        end = gap.end() if gap else len(text)
        yield text[at:end]
        at = end


def run_buckets(text: str | None, longest: int, known: _Spans, buckets: _Buckets) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of one to ``longest`` consecutive words."""
    words, found, carried = 0, [], ""
    for block in _blocks((text or "").encode().lower().decode()):
        # The last words of the block before begin runs that end in this one.
        text, seen = carried + block, len(carried)
        spans = word_spans(text, known)
        for size in range(1, longest + 1):
            for (begin, _), (_, end) in zip(spans, spans[size - 1:]):
                if end > seen:
                    found.append(buckets[text[begin:end]])
        words += sum(end > seen for _, end in spans) if carried else len(spans)
        if longest > 1:
            carried = text[spans[-min(longest - 1, len(spans))][0]:] if spans else text
    return words, found


def _hash_runs(text_col: int, longest: int, buckets: int):
    dtype = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, places = _Spans(), _Buckets(buckets)
        for batch in batches:
            found = [run_buckets(t, longest, known, places) for t in batch.column(text_col).to_pylist()]
            held = [np.array(runs, dtype).tobytes() for _, runs in found]
            yield pa.RecordBatch.from_arrays(
                [*[c for k, c in enumerate(batch.columns) if k != text_col],
                 pa.array([n for n, _ in found], pa.int64()), pa.array(held, pa.binary())],
                [*[n for k, n in enumerate(batch.schema.names) if k != text_col], "n_words", "runs"])
    return run, dtype


def _bucket_counts(runs: DataFrame, dtype: str, buckets: int) -> np.ndarray:
    """Number of runs in each bucket over all rows; one number a bucket reaches the driver."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column(0):
                total += np.bincount(np.frombuffer(held.as_py(), dtype), minlength=buckets)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share of the target to its share of the documents, one added each."""
    n = len(docs)
    ratio = ((target + 1.0) * (docs.sum() + float(n))) / ((docs + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _mean_gain(gains: np.ndarray, dtype: str):
    @F.pandas_udf("long")
    def mean(runs):
        import pandas as pd
        rows = (np.frombuffer(held, dtype) for held in runs)
        return pd.Series([int(gains[r].sum()) // len(r) if len(r) else 0 for r in rows], dtype="int64")
    return mean("runs")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that the seed and the row's key decide."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8),
               16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def resample_towards(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text",
                     longest: int = 2, buckets: int = 10_000, min_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` percent of the documents, preferring those that read like ``target``.

    Returns a row per document: its id, ``n_features`` (runs of one to
    ``longest`` words, repeats counted), ``weight`` (mean gain of its runs, 0
    without any), ``score`` (weight plus noise) and ``rank`` among the drawn,
    from 1 by descending score, ties by id; null if not drawn. Only documents
    of ``min_words`` words or more are drawn and counted for the percentage. A
    null text has no words; a null id has the noise of an empty one. Other
    columns are ignored, whatever their names; repeated rows count each.
    """
    hash_runs, dtype = _hash_runs(1, longest, buckets)
    schema = lambda df: f"id {df.schema[0].dataType.simpleString()}, n_words long, runs binary"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = materialise(docs.sparkSession, rows.mapInArrow(hash_runs, schema(rows)), "resampling", "runs")
    wanted = target.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(_bucket_counts(runs, dtype, buckets),
                         _bucket_counts(wanted.mapInArrow(hash_runs, schema(wanted)), dtype, buckets))

    weighed = runs.select("id", "n_words", (F.octet_length("runs") / np.dtype(dtype).itemsize).cast("long").alias("n_features"),
                          _mean_gain(gains, dtype).alias("weight")) \
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
    weighed = materialise(docs.sparkSession, weighed, "resampling", "weights")
    eligible = F.col("n_words") >= min_words
    drawn = weighed.where(eligible).count() * percent // 100
    ranked = global_rank(weighed.where(eligible), [F.desc("score"), F.asc_nulls_last("id")], "rank")
    out = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        weighed.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
    return out.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
