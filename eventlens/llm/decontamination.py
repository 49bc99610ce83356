"""Finding benchmark passages in training documents by spaced-seed hashing.

A seed hashes some words of a ten-word window and ignores the others, so a
copied passage is still hit where single words were replaced. Hits are joined
with the benchmark on the hash and name the alignments of a document and an
item that may hold a passage; there the words of both are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import mix, powers, text_batches, word_hashes
from eventlens.sources.sinks import materialise

# Word offsets that each seed hashes. Whichever words differ, one seed hits every stretch of ten or more words that
# begins and ends with equal words and has four equal words in five.
SEEDS = ((0, 1, 4, 5, 6, 8), (0, 1, 2, 3, 4, 6), (0, 1, 3, 7, 8, 9), (0, 2, 5, 7, 8, 9), (0, 1, 2, 4, 7, 8),
         (0, 2, 3, 4, 6, 8))
# The seeds fit no window into fewer than seven words, so such items are hashed whole, by a seed of their own.
WHOLE = {len(SEEDS) + n: tuple(range(n)) for n in range(1, 7)}
# Fewest words of a block; documents are cut into blocks at least as long as the longest item.
BLOCK = 64
# Bytes of words handed over together.
BATCH_BYTES = 1 << 23
# Bits of the filter that keeps documents' windows unlike any benchmark window out of the shuffle.
FILTER_BITS = 26


def seed_hashes(words: np.ndarray, at: np.ndarray,
                whole: dict[int, tuple[int, ...]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each seed, with those in ``whole``: its number, the word numbers where a window of one text begins, and the hashes there."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    for k, offsets in (dict(enumerate(SEEDS)) | whole).items():
        span = offsets[-1] + 1
        n = len(words) - span + 1
        if n < 1:
            continue
        begins = np.flatnonzero(text[:n] == text[span - 1:])
        total = np.full(n, k, np.uint64)
        for offset, weight in zip(offsets, powers(0xE7037ED1A0B428DB, len(offsets) + 1)[1:]):
            total += words[offset:offset + n] * weight
        yield k, begins, mix(total[begins])


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each hash."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return hashes >> np.uint64(64 - FILTER_BITS), (hashes >> np.uint64(8)) & mask


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (item, seed, item_at, hash) of every window of the items."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
        for begin, end in text_batches(texts):
            words, at = word_hashes(texts[begin:end])
            for seed, places, hashes in seed_hashes(words, at, WHOLE):
                own = np.searchsorted(at, places, side="right") - 1
                if seed in WHOLE:
                    alone = np.diff(at)[own] == len(WHOLE[seed])
                    own, places, hashes = own[alone], places[alone], hashes[alone]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[begin:end][own], pa.int64()), pa.array(np.full(len(own), seed, np.int32)),
                     pa.array((places - at[own]).astype(np.int64)), pa.array(hashes.view(np.int64))],
                    ["item", "seed", "item_at", "hash"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (item, length, item_words) of the items, the words as 64-bit hashes."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for begin, end in text_batches(texts):
            words, at = word_hashes(texts[begin:end])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[begin:end], pa.array(np.diff(at), pa.int64()),
                 pa.array([words[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                ["item", "length", "item_words"])


def _hit_blocks(kept, size: int, whole: dict[int, tuple[int, ...]]):
    """Rows (id, block, first, words, hits) of the blocks in which the filter in ``kept`` lets a window through.

    ``words`` begins one block earlier, at word ``first``, and ends one later,
    so it holds whatever an item of at most ``size`` words can lie beside.
    """
    hit = pa.struct([("seed", pa.int32()), ("doc_at", pa.int64()), ("hash", pa.int64())])
    rows = max(1, BATCH_BYTES // (24 * size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            for begin, end in text_batches(texts):
                words, at = word_hashes(texts[begin:end])
                found = []
                for seed, places, hashes in seed_hashes(words, at, whole):
                    one, two = _slots(hashes)
                    let = np.flatnonzero(kept.value[one])
                    let = let[kept.value[two[let]]]
                    found.append((np.full(len(let), seed, np.int32), places[let], hashes[let].view(np.int64)))
                if not found:
                    continue
                seeds, places, hashes = (np.concatenate(x) for x in zip(*found))
                own = np.searchsorted(at, places, side="right") - 1
                places = places - at[own]
                order = np.lexsort((places // size, own))
                seeds, places, hashes, own = seeds[order], places[order], hashes[order], own[order]
                block = places // size
                new = np.flatnonzero(np.diff(own, prepend=-1) | np.diff(block, prepend=-1))
                for k in range(0, len(new), rows):
                    heads = new[k:k + rows]
                    stop = new[k + rows] if k + rows < len(new) else len(own)
                    text, number = own[heads], block[heads]
                    first = np.maximum(number - 1, 0) * size
                    last = np.minimum(at[text] + (number + 2) * size, at[text + 1])
                    hits = pa.StructArray.from_arrays(
                        [pa.array(x[heads[0]:stop]) for x in (seeds, places, hashes)], fields=list(hit))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[begin:end][text], pa.int64()), pa.array(number, pa.int64()),
                         pa.array(first, pa.int64()),
                         pa.array([words[a:b].tobytes() for a, b in zip(at[text] + first, last)], pa.binary()),
                         pa.ListArray.from_arrays(pa.array(np.append(heads, stop) - heads[0], pa.int32()), hits)],
                        ["id", "block", "first", "words", "hits"])
    return run


def _filter(windows: DataFrame) -> np.ndarray:
    """One flag per filter slot; the bits are gathered in at most 2**(FILTER_BITS - 6) packed rows."""
    one = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    two = F.shiftrightunsigned("hash", 8).bitwiseAND((1 << FILTER_BITS) - 1)
    packed = (windows.select(F.explode(F.array(one, two)).alias("slot"))
              .groupBy(F.shiftright("slot", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[packed.column("word").to_numpy()] = packed.column("bits").to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def best_stretch(places: np.ndarray, shortest: int, min_equal: float) -> tuple[int, int, int] | None:
    """The stretch with most equal words among all that are long and equal enough: first place, length, equal words.

    ``places`` are the ascending places of equal words; a stretch begins and ends with one.
    """
    if not len(places):
        return None
    order = np.arange(len(places))
    # Words i to j are equal enough if before[i] <= after[j]; the first such i gives the longest stretch that ends at j.
    before = order - min_equal * places
    after = order + 1 - min_equal * (places + 1)
    first = np.searchsorted(-np.minimum.accumulate(before), -after - 1e-9)
    n_words = places - places[first] + 1
    n_equal = np.where(n_words >= shortest, order - first + 1, 0)
    last = int(n_equal.argmax())
    return (int(places[first[last]]), int(n_words[last]), int(n_equal[last])) if n_equal[last] else None


def _passages(min_words: int, min_equal: float, fuzzy_from: int):
    """Rows (id, item, n_equal, doc_word, item_word, n_words) of the alignments that hold a passage."""
    names = ("id", "item", "shift", "first", "words", "item_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for id_, item, shift, first, words, own in zip(*(batch.column(c).to_pylist() for c in names)):
                words, own = np.frombuffer(words, np.uint64), np.frombuffer(own, np.uint64)
                # Item word k lies beside word k + shift of the document.
                begin, end = max(0, first - shift), min(len(own), first + len(words) - shift)
                places = begin + np.flatnonzero(own[begin:end] == words[begin + shift - first:end + shift - first])
                if stretch := best_stretch(places, min(min_words, len(own)),
                                              min_equal if len(own) >= fuzzy_from else 1.0):
                    at, n_words, n_equal = stretch
                    found.append((id_, item, n_equal, at + shift, at, n_words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 6)],
                ["id", "item", "n_equal", "doc_word", "item_word", "n_words"])
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", min_words: int = 12,
                            min_equal: float = 0.8, shortest_item: int = 5, fuzzy_from: int = 10) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    A pair is reported if one alignment has any stretch of at least
    ``min_words`` words (or the whole item, if it is shorter) of which
    ``min_equal`` are equal, whatever lies beside it; a stretch begins and ends
    with equal words. With ``min_equal`` of 0.8 or more and ``min_words`` of
    ten or more, no passage of an item of ten or more words is missed. Returns
    the two ids, ``doc_word`` and ``item_word`` (where the stretch begins),
    ``n_words`` (its length) and ``n_equal``; of several stretches the one with
    most equal words, then the first. Case and punctuation are ignored, and
    whole texts are searched.

    Items of fewer than ``fuzzy_from`` words, ten at least, are reported where
    they are copied word for word. Items of fewer than ``shortest_item`` words
    are left out, since a common phrase says little; with 1 all are searched.
    Null texts and null ids match nothing; rows that repeat an
    id are searched as texts of one document or item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null")
    compared = materialise(spark, items.mapInArrow(_item_words, "item long, length long, item_words binary")
                           .where(F.col("length") >= shortest_item), "benchmark-words")
    indexed = materialise(spark, items.mapInArrow(_item_windows, "item long, seed int, item_at long, hash long"),
                          "benchmark-windows")
    lengths = {r["length"] for r in compared.select("length").distinct().collect()}
    size = max({BLOCK} | lengths)
    whole = {k: offsets for k, offsets in WHOLE.items() if len(offsets) in lengths}
    kept = spark.sparkContext.broadcast(_filter(indexed))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null")
    blocks = materialise(spark, texts.mapInArrow(
        _hit_blocks(kept, size, whole), "id long, block long, first long, words binary, "
                                 "hits array<struct<seed:int,doc_at:bigint,hash:bigint>>"), "benchmark-hits")
    shifts = (blocks.select("id", "block", F.inline("hits")).join(indexed, ["seed", "hash"])
              .select("id", "block", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct())
    passages = (shifts.join(blocks.drop("hits"), ["id", "block"]).join(compared.drop("length"), "item")
                .mapInArrow(_passages(min_words, min_equal, fuzzy_from), "id long, item long, n_equal long, doc_word long, "
                                                             "item_word long, n_words long"))
    best = F.min(F.struct((-F.col("n_equal")).alias("order"), "doc_word", "item_word", "n_words", "n_equal"))
    return (passages.groupBy("id", "item").agg(best.alias("passage"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "passage.doc_word",
                    "passage.item_word", "passage.n_words", "passage.n_equal"))
