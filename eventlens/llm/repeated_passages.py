"""Removal of passages that repeat word for word anywhere in a corpus, whatever surrounds them.

A window is ``min_words`` consecutive words. The short word run with the least
hash in it is its anchor. Equal windows have equal anchors, so only windows of
an anchor that occurs twice can repeat. Consecutive windows that share one
occurrence of an anchor form a stretch.
Stretches that occur twice as a whole repeat entirely. The different stretches
of one anchor are a reference shard: its suffix automaton tells for every word
how long a run that ends there also ends elsewhere in the shard, and runs of
``min_words`` or more are removed.

A document meets only the shards of its own anchors, so the work grows with
the text and not with its square. Where an anchor has too many stretches for
one automaton, as in a line that many texts share, longer anchors divide them:
the words before the anchor or those after it are added to it. Where a longer
anchor still has too many, their windows are matched by hash instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.suffix_automaton import match_lengths
from eventlens.llm.words import mix, powers, shingles
from eventlens.sources.sinks import materialise

# Words are separated by blanks and the control characters from tab to carriage return.
_space = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD = np.array([c != 0x20 and not 0x09 <= c <= 0x0D for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
# Bytes hashed at a time; one more word may follow.
BLOCK = 1 << 19
KEY = ["key", "check"]
# A key with more than one row in so many is kept out of the shuffle.
KEYS_APART = 1000
# Most stretches in one automaton.
SHARD_STRETCHES = 1000
STRETCH = "key long, check long, start int, n int, anchor long, stretch long"


def _hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, in order."""
    inverse, found, at = pow(_BASE, -1, 1 << 64), [np.empty(0, np.uint64)], 0
    while at < len(text):
        gap = _space.search(text, at + BLOCK)
        end = gap.start() if gap else len(text)
        codes = np.frombuffer(text, np.uint8, end - at, at)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = _IS_WORD[codes]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers(_BASE, len(codes)), out=sums[1:])
        found.append(mix((sums[last] - sums[first]) * powers(inverse, len(codes) + 1)[first]))
        at = end
    return np.concatenate(found)


def _batches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about BLOCK bytes: the first one's number, all word hashes, and each text's number of words."""
    held, size, first = [], 0, 0
    for k, text in enumerate(texts.cast(pa.binary())):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= BLOCK or k == len(texts) - 1:
            whole = _hash_words(b" ".join(held))
            yield first, whole, np.array([len(t.split()) for t in held])
            held, size, first = [], 0, k + 1


def _find_stretches(min_words: int, anchor_words: int):
    """Rows of STRETCH for the texts of (key, check, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in range(2)]
            for first, words, lengths in _batches(batch.column(2)):
                n = len(words) - min_words + 1
                if n < 1:
                    continue
                text = np.repeat(np.arange(len(lengths)), lengths)
                windows, grams = shingles(words, min_words), shingles(words, anchor_words)
                anchor, at = grams[:n].copy(), np.arange(n)
                for k in range(1, min_words - anchor_words + 1):
                    less = grams[k:k + n] < anchor
                    np.copyto(anchor, grams[k:k + n], where=less)
                    np.copyto(at, np.arange(k, k + n), where=less)
                # A stretch is so short that its first and last window hold all its words.
                inside = text[:n] == text[min_words - 1:]
                new = np.ones(n, bool)
                new[1:] = (at[1:] != at[:-1]) | (text[1:n] != text[:n - 1]) | (inside[1:] != inside[:-1])
                start = np.flatnonzero(new)
                size = np.diff(np.append(start, n))
                start, size = start[inside[start]], size[inside[start]]
                stretch = mix(windows[start] + mix(windows[start + size - 1] + size.astype(np.uint64)))
                text_start = np.cumsum(lengths) - lengths
                row = text[start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[0][first + row]), pa.array(keys[1][first + row]),
                     pa.array((start - text_start[row]).astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(anchor[start].view(np.int64)), pa.array(stretch.view(np.int64))],
                    ["key", "check", "start", "n", "anchor", "stretch"])
    return run


def _with_longer_anchors(words: np.ndarray, min_words: int, anchor_words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """A stretch in up to two parts, each as its anchor, its first window and its words.

    A window with ``before`` or more words ahead of the anchor has them in its
    new anchor, any other window has the words after the old one. So equal
    windows still have equal anchors.
    """
    at = int(np.argmin(shingles(words[:min_words], anchor_words)))
    n, before = len(words) - min_words + 1, (min_words - anchor_words + 1) // 2
    after = min_words - anchor_words - before + 1
    cut = min(max(at - before + 1, 0), n)
    for first, last, begin, end in ((0, cut, at - before, at + anchor_words), (cut, n, at, at + anchor_words + after)):
        if first < last:
            yield int(shingles(words[begin:end], end - begin).view(np.int64)[0]), first, words[first:last + min_words - 1]


def _stretch_words(min_words: int, anchor_words: int):
    """The listed stretches of each text with the hashes of their words, as little-endian 64-bit integers.

    Divided ones come in parts with longer anchors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = dict(zip(batch.schema.names, batch.columns))
            for key, check, text, spans in zip(*(named[c] for c in (*KEY, "text", "spans"))):
                words, parts = _hash_words(text.cast(pa.binary()).as_py()), []
                for s in spans.as_py():
                    own = words[s["start"]:s["start"] + s["n"] + min_words - 1]
                    found = _with_longer_anchors(own, min_words, anchor_words) if s["divided"] else [(s["anchor"], 0, own)]
                    parts += [(s["start"] + first, anchor, s["divided"], part.tobytes()) for anchor, first, part in found]
                columns = zip(*parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(parts), pa.int64()), pa.array([check.as_py()] * len(parts), pa.int64()),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.bool_(), pa.binary())))],
                    ["key", "check", "start", "anchor", "divided", "words"])
    return run


def _match_stretches(min_words: int):
    """Runs of windows that occur twice among the stretches of an anchor, as (key, check, start, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for stretches in batch.column(0):
                stretches = stretches.as_py()
                words = [np.frombuffer(s["words"], np.uint64) for s in stretches]
                _, numbers = np.unique(np.concatenate(words), return_inverse=True)
                ends = np.cumsum([len(w) for w in words])
                matched = match_lengths([part.tolist() for part in np.split(numbers, ends[:-1])])
                for s, lengths in zip(stretches, matched):
                    repeats = np.array([0, *(k >= min_words for k in lengths[min_words - 1:]), 0], np.int8)
                    edges = np.flatnonzero(np.diff(repeats)).tolist()
                    found += [(s["key"], s["check"], s["start"] + a, b - a) for a, b in zip(edges[::2], edges[1::2])]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                ["key", "check", "start", "n"])
    return run


def _hash_windows(min_words: int):
    """Two hashes of every window of each stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = dict(zip(batch.schema.names, batch.columns))
            for key, check, start, words in zip(*(named[c].to_pylist() for c in (*KEY, "start", "words"))):
                words = np.frombuffer(words, np.uint64)
                n = len(words) - min_words + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, key)), pa.array(np.full(n, check)),
                     pa.array(np.arange(start, start + n, dtype=np.int32)),
                     pa.array(shingles(words, min_words).view(np.int64)),
                     pa.array(shingles(mix(words), min_words).view(np.int64))],
                    ["key", "check", "start", "h1", "h2"])
    return run


def _cut(min_words: int, id_name: str):
    """Words of each text that no listed window covers, as their digest and number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = dict(zip(batch.schema.names, batch.columns))
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(named["text"].cast(pa.binary()), named["spans"]):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for s in spans.as_py():
                        edges[s["start"]] += 1
                        edges[s["start"] + s["n"] + min_words - 1] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [named[id_name], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])
    return run


def _with_key(rows: DataFrame, keys: DataFrame, on: list[str], size: str, total: int) -> DataFrame:
    """Rows whose key is among ``keys``, with its number of rows ``size``, also where one key has most of them.

    Fewer than KEYS_APART keys can each have more than that fraction of all
    rows; these few are broadcast, so their rows stay where they are.
    """
    keys = keys.select(*on, size)
    many = F.broadcast(keys.where(F.col(size) * KEYS_APART > total))
    few = keys.where(F.col(size) * KEYS_APART <= total)
    return rows.join(many, on).unionByName(rows.join(many, on, "left_anti").join(few, on))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 35) -> DataFrame:
    """Remove every word that lies in a window of ``min_words`` words which starts anywhere else too.

    Returns a row per document: its id, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one blank. All copies of a passage
    go, the first one included, also inside one document; windows are judged on
    the texts as given. A null text has no words. Rows that are equal count as
    copies of each other; null ids are allowed, other columns are ignored.
    """
    spark = docs.sparkSession
    # The content names a row, so that a repeated task finds the same one.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("key"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("check"))
    anchor_words = max(1, min_words // 4)
    found = materialise(spark, rows.select(*KEY, "text").mapInArrow(_find_stretches(min_words, anchor_words), STRETCH),
                        "repeated-passages", "stretches")
    twice = materialise(spark, found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1"),
                        "repeated-passages", "anchors")
    found = materialise(spark, _with_key(found, twice, ["anchor"], "uses", found.count()).drop("uses"),
                        "repeated-passages", "candidates")

    kinds = found.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("uses"),
                                                   F.min(F.struct(*KEY, "start", "n")).alias("one"))
    kinds = materialise(spark, kinds, "repeated-passages", "kinds")
    whole = _with_key(found, kinds.where("uses > 1"), ["anchor", "stretch"], "uses", found.count())
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    to_match = _with_key(kinds, mixed, ["anchor"], "kinds", kinds.count()).select(
        "one.*", "anchor", (F.col("kinds") > SHARD_STRETCHES).alias("divided"))
    to_match = to_match.groupBy(*KEY).agg(F.collect_list(F.struct("start", "n", "anchor", "divided")).alias("spans"))
    stretches = rows.join(to_match, KEY).mapInArrow(
        _stretch_words(min_words, anchor_words),
        "key long, check long, start int, anchor long, divided boolean, words binary")
    stretches = materialise(spark, stretches, "repeated-passages", "references")

    divided = stretches.where("divided")
    parts = materialise(spark, divided.groupBy("anchor").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1"),
                        "repeated-passages", "longer-anchors")
    divided = _with_key(divided, parts, ["anchor"], "parts", divided.count())
    in_automata = stretches.where("not divided").unionByName(
        divided.where(F.col("parts") <= SHARD_STRETCHES).drop("parts"))
    shards = in_automata.groupBy("anchor").agg(
        F.collect_list(F.struct(*KEY, "start", "words")).alias("stretches"))
    matched = shards.select("stretches").mapInArrow(_match_stretches(min_words), "key long, check long, start int, n int")

    windows = divided.where(F.col("parts") > SHARD_STRETCHES).select(*KEY, "start", "words").mapInArrow(
        _hash_windows(min_words), "key long, check long, start int, h1 long, h2 long")
    windows = materialise(spark, windows, "repeated-passages", "windows")
    again = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("h1", "h2")
    single = windows.join(again, ["h1", "h2"], "left_semi").select(*KEY, "start", F.lit(1).alias("n"))
    covered = (whole.select(*KEY, "start", "n").unionByName(matched).unionByName(single)
               .groupBy(*KEY).agg(F.collect_set(F.struct("start", "n")).alias("spans")))

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.join(covered, KEY, "left")
            .mapInArrow(_cut(min_words, "id"), f"id {id_type}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))
