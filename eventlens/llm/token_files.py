"""Token-id tables in Parquet that can be read by document, by column or in full.

Files hold documents in ascending id order with their ids as a list column,
dictionary or delta encoded, in row groups and pages of controlled size. Page
indexes let a reader fetch one document's ids, and the counts can be read
without touching any id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Parquet settings of a token table.
LAYOUT = {"parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "2000",
          "parquet.enable.dictionary": "true", "parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}


class _Words(dict):
    """Numbers words as they are first looked up and remembers the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class _Spelling(dict):
    """How the tokenizer's model spells each character, by code point, asked for once."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = spelled = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(code)))
        return spelled


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer first cuts a text into pre-tokens and encodes each on its
    own. A text is cut here before every blank, line feed, point and comma;
    nearly always a pre-token begins there, so the ids of the parts in a row
    are those of the text. A text where that is in doubt, such as one with
    runs of blanks or points, is encoded as a whole.
    """

    MOST_WORDS = 450_000
    CUTS = " \n.,"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model, self.spelling = self.tokenizer.model, _Spelling(self.tokenizer.pre_tokenizer)
        self.words, self.ids = _Words(), np.empty(0, np.int32)
        self.begins, self.lengths = np.empty(0, np.int32), np.empty(0, np.int32)
        # Of each word, as bits: begins with a point or comma (1), is a blank or begins with two (2), does not end
        # with a letter or digit (4), ends with a blank (8). A cut is in doubt where 1 follows 4, or 2 follows 8.
        self.kinds = np.empty(0, np.uint8)
        self.uses = np.empty(0, np.int64)

    def _forget_rare(self) -> None:
        """Remember only the half of the words that was used most."""
        kept = np.sort(np.argpartition(-self.uses, len(self.uses) // 2)[:len(self.uses) // 2])
        words, self.words = list(self.words), _Words()
        self.words.update((words[k], n) for n, k in enumerate(kept.tolist()))
        self.ids, self.lengths = self._ids_of(kept), self.lengths[kept]
        self.begins = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        self.kinds, self.uses = self.kinds[kept], self.uses[kept] // 2

    def _ids_of(self, words: np.ndarray) -> np.ndarray:
        lengths = self.lengths[words]
        shifts = self.begins[words] - (np.cumsum(lengths) - lengths)
        return self.ids[np.repeat(shifts, lengths) + np.arange(lengths.sum())]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of short parts. Plain words go to the model without the tokenizer's other steps.

        A blank belongs to the letters after it, a line feed is a pre-token of its own.
        """
        model, spelling = self.model.tokenize, self.spelling
        feed = [t.id for t in model("\n".translate(spelling))]
        found = [[t.id for t in model(w.translate(spelling))] if w[w[:1] == " ":].isalpha()
                 else feed + [t.id for t in model(w[1:].translate(spelling))] if w[:1] == "\n" and w[1:].isalpha()
                 else None for w in words]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(others, self._encode([words[k] for k in others])):
            found[k] = ids
        return found

    def _learn(self) -> None:
        new = self._encode_words(self.words.new)
        lengths = np.fromiter(map(len, new), np.int32, len(new))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lengths, dtype=np.int32) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.int32, int(lengths.sum()))])
        kinds = [(w[:1] in (".", ",")) + 2 * w[:2].isspace() + 4 * (not w[-1:].isalnum()) + 8 * w[-1:].isspace()
                 for w in self.words.new]
        self.kinds = np.concatenate([self.kinds, np.array(kinds, np.uint8)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.words.new.clear()

    def _cut(self, text: str) -> list[str]:
        for c in self.CUTS:
            text = text.replace(c, "\0" + c)
        return text.split("\0")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if len(self.words) > self.MOST_WORDS:
            self._forget_rare()
        number = self.words.__getitem__
        found = [list(map(number, self._cut(text))) for text in texts]
        if self.words.new:
            self._learn()
        held = np.fromiter(map(len, found), np.int64, len(found))
        words = np.fromiter(chain.from_iterable(found), np.int64, int(held.sum()))
        self.uses += np.bincount(words, minlength=len(self.uses))
        ids, ends = self._ids_of(words), np.cumsum(self.lengths[words])
        last = np.cumsum(held)
        counts = np.diff(np.append(0, ends)[np.append(0, last)])

        kinds = self.kinds[words]
        doubt = np.flatnonzero(kinds[1:] & (kinds[:-1] >> 2) & 3) + 1
        # The first part of a text has no part before it, unless the text itself held the mark of the cuts.
        whole = set(np.searchsorted(last, doubt[~np.isin(doubt, last)], side="right").tolist())
        whole |= {k for k, text in enumerate(texts) if "\0" in text}
        if whole:
            parts, whole = np.split(ids, np.cumsum(counts)[:-1]), sorted(whole)
            for k, own in zip(whole, self._encode([texts[k] for k in whole])):
                parts[k] = np.array(own, np.int32)
                counts[k] = len(own)
            ids = np.concatenate(parts)
        return ids, counts


@cache
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def _token_rows(tokenizer, end_id: int, batch_chars: int = 1_000_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from eventlens.llm.words import text_batches

        encoder, before, part = _encoder(tokenizer.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for begin, end in text_batches(texts, batch_chars):
                ids, counts = encoder.encode([t or "" for t in texts[begin:end]])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                offsets = np.append(0, np.cumsum(counts + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], pa.array(np.full(end - begin, part, np.int32)),
                     pa.array(before + offsets[:-1]), pa.array(counts + 1),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))],
                    ["id", "part", "part_start", "n_tokens", "ids"])
                before += int(offsets[-1])
    return run


def write_token_table(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text and write the token table to a new folder.

    ``end_id`` closes each document; a null or empty text consists of it
    alone. Files and the rows in them follow the ascending id (null ids first;
    rows that repeat an id are neighbours). Other columns are not written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_token_rows(shared, end_id), "id long, part int, part_start long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows (id, start, n_tokens, ids) of a token table; ``start`` counts the ids of all documents before.

    Columns that are not used are not read.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    starts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(starts), "part")
            .select("id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def ids_crc32(ids: str) -> Column:
    """Unsigned CRC-32 of an id list as little-endian unsigned 32-bit integers."""
    @F.pandas_udf("long")
    def crc32(lists):
        import pandas as pd
        return pd.Series([zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in lists], dtype="int64")

    return crc32(F.col(ids))
