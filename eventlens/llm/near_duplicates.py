"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Documents with the same words in the same order form a class first, so any
number of copies costs one row. MinHash signatures of the classes are cut into
bands; classes that agree on a band meet in a bucket, and every pair of a
bucket is verified on its full n-gram sets. Buckets are compared block by
block inside tasks, which return link counts and a spanning forest instead of
the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.units import block_pairs, local_roots, to_compare
from eventlens.llm.words import mix, powers, sequence_keys, shingles, text_batches, word_hashes
from eventlens.sources.sinks import materialise

# Characters of text in one block of a bucket.
BLOCK_CHARS = 1_500_000
# Characters that a document counts at least, which bounds the documents of a block.
ROW_CHARS = 1000


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find ``recall`` of pairs at the threshold.

    A pair of similarity t shares a band of r rows with probability t**r, so
    it is missed by all b bands with probability (1 - t**r)**b.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding of so few hashes reaches this recall")
    return best


def _signatures(size: int, bands: int, rows: int):
    multipliers = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    weights = powers(0xA0761D6478BD642F, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys, texts = batch.column(0), batch.column(1), batch.column(2).to_pylist()
            for begin, end in text_batches(texts):
                words, at = word_hashes(texts[begin:end])
                keys, mins = [], np.zeros((end - begin, bands * rows), np.uint64)
                for k in range(end - begin):
                    own = words[at[k]:at[k + 1]]
                    keys.append(sequence_keys(own))
                    if len(own):
                        grams = shingles(own, size)
                        for part in range(0, len(grams), 4096):
                            low = (grams[part:part + 4096] * multipliers[:, None]).min(axis=1)
                            mins[k] = np.minimum(mins[k], low) if part else low
                hashed = mix((mins.reshape(-1, bands, rows) * weights).sum(axis=2, dtype=np.uint64)).view(np.int64)
                counts = np.diff(at)[:end - begin]
                offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids[begin:end], text_keys[begin:end], pa.array([len(t or "") for t in texts[begin:end]], pa.int64()),
                     pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashed[counts > 0].ravel()))],
                    ["id", "text_key", "chars", "key1", "key2", "bands"])

    return run


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], column[a:b] - begin] = 1
        out += present[left] @ present[right].T
    return out


def _verify(size: int, threshold: float):
    def run(unit: pa.Table) -> pa.Table:
        rows = np.stack([unit.column(c).to_numpy() for c in ("id", "text_key")])
        unit = unit.take(np.unique(rows, axis=1, return_index=True)[1])  # repeated rows of one document
        ids = unit.column("id").to_numpy()
        copies = unit.column("copies").to_numpy()
        band = unit.column("band")[0].as_py()
        bands = np.array(unit.column("bands").to_pylist(), np.int64)
        left, right = to_compare(unit.column("block").to_numpy(), unit.column("low")[0].as_py(),
                                 unit.column("high")[0].as_py())
        texts = unit.column("text").to_pylist()
        sets: list[np.ndarray] = []
        for begin, end in text_batches(texts):
            words, at = word_hashes(texts[begin:end])
            sets += [np.unique(shingles(words[at[k]:at[k + 1]], size)) for k in range(end - begin)]
        lengths = np.array([len(s) for s in sets])
        shared = _shared(sets, left, right)
        linked = shared >= threshold * (lengths[left][:, None] + lengths[right] - shared) - 1e-6
        if unit.column("low")[0].as_py() == unit.column("high")[0].as_py():
            linked &= np.arange(len(left))[:, None] < np.arange(len(right))
        a, b = np.nonzero(linked)
        a, b = left[a], right[b]
        for earlier in range(band):  # a pair counts in the first band that it shares
            new = bands[a, earlier] != bands[b, earlier]
            a, b = a[new], b[new]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        roots, found = local_roots(ids, a, b), links > 0
        return pa.table({"id": ids[found], "root": roots[found], "links": links[found]})

    return run


def ngram_jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                       threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``class_id`` (smallest id of the
    documents with the same word sequence), ``group_id`` (smallest id
    reachable over links) and ``n_links`` (other documents linked directly,
    copies included). ``recall`` is the share of pairs just at the threshold
    that the banding finds; more similar pairs are found more surely, and no
    pair below the threshold is linked.

    Words ignore case and punctuation. A text of fewer than ``size`` words is
    one n-gram of all its words. Null texts and texts without a word link with
    nothing. Rows with a null id are returned with null results; rows that
    repeat an id are taken as copies. Other columns are ignored.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    signed = materialise(spark, texts.mapInArrow(
        _signatures(size, bands, rows),
        "id long, text_key long, chars long, key1 long, key2 long, bands array<long>"), "signatures")

    classes = (signed.where("id is not null and size(bands) > 0").groupBy("key1", "key2")
               .agg(F.min(F.struct("id", "text_key", "chars", "bands")).alias("rep"), F.count("*").alias("copies"))
               .select("key1", "key2", "copies", "rep.*"))
    classes = materialise(spark, classes, "classes")
    placed = classes.select("id", "text_key", "chars", F.posexplode("bands").alias("band", "hash"))
    # Similar documents share most bands: a bucket with the same members as an earlier one adds nothing.
    buckets = (placed.groupBy("band", "hash")
               .agg(F.count("*").alias("n"), F.sum(F.col("chars") + ROW_CHARS).alias("weight"),
                    F.bit_xor(F.xxhash64("id", "text_key")).alias("x"),
                    F.bit_xor(F.xxhash64("text_key", "id")).alias("y"))
               .where("n > 1").groupBy("n", "x", "y")
               .agg(F.min(F.struct("band", "hash", "weight")).alias("first")).select("first.*"))
    members = block_pairs(placed.drop("chars"), ["band", "hash"], buckets, BLOCK_CHARS)
    members = materialise(
        spark, members.join(classes.select("id", "text_key", "copies", "bands"), ["id", "text_key"]), "members")
    verified = (members.join(texts.where("text is not null"), ["id", "text_key"])
                .groupBy("band", "hash", "low", "high")
                .applyInArrow(_verify(size, threshold), "id long, root long, links long"))
    verified = materialise(spark, verified, "links")

    groups = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (verified.groupBy("id").agg(F.sum("links").alias("links"))
             .join(groups, "id", "left"))
    classes = (classes.select("key1", "key2", F.col("id").alias("rep"), "copies")
               .join(found.withColumnRenamed("id", "rep"), "rep", "left"))
    has_words = F.col("id").isNotNull() & (F.size("bands") > 0)
    return (signed.select("id", F.when(has_words, F.col("key1")).alias("key1"),
                          F.when(has_words, F.col("key2")).alias("key2"))
            .join(classes, ["key1", "key2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("rep", "id").alias("class_id"),
                    F.coalesce("component", "rep", "id").alias("group_id"),
                    F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
                    .alias("n_links")))
