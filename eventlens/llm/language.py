"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks its most frequent letter n-grams. A document's own
most frequent n-grams are ranked the same way over its whole text; the
language whose ranks lie closest (the out-of-place distance) is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Ranked n-grams of a profile and of a document.
RANKS = 300
# Characters counted at a time; longer texts are counted in pieces that are added up.
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Code point of every letter of the basic plane, 0 for all other characters."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(1 << 16)] + [0], np.int64)


def _count(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(grams, return_counts=True)
    grams, place = np.unique(grams, return_inverse=True)
    return grams, np.bincount(place, counts, len(grams)).astype(np.int64)


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the text's letter n-grams of one to three characters.

    Case is ignored and every other character is a blank; an n-gram may begin
    or end with a blank, which marks the edge of a word.
    """
    text = f" {(text or '').lower()} "
    found = []
    for begin in range(0, len(text) - 1, PIECE):
        piece = text[begin:begin + PIECE + 2]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        c = _letters()[np.minimum(codes, 1 << 16)]
        beyond = np.flatnonzero(codes >= 1 << 16)
        c[beyond] = [chr(x).isalpha() for x in codes[beyond]]  # all these letters count as one
        first, last = c[1:PIECE + 1], c[2:]
        pairs = (c[:-1][:PIECE] << 16 | first) + (1 << 48)
        triples = (c[:-2] << 32 | c[1:-1] << 16 | last) + (2 << 48)
        found.append(_count(np.concatenate([first[first > 0], pairs[(c[:-1][:PIECE] > 0) | (first > 0)],
                                            triples[c[1:-1] > 0]])))
    if len(found) == 1:
        return found[0]
    return _count(*(np.concatenate(x) for x in zip(*found)))


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The RANKS most frequent n-grams, most frequent first, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:RANKS]]


class Profiles:
    """Ranked n-grams of each language, ready for distance look-ups."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.grams = np.unique(np.array([g for r in ranked.values() for g in r], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, ranked[language]), k] = np.arange(len(ranked[language]))

    def complete(self) -> list[str]:
        """Languages seen in enough text to rank RANKS n-grams; closeness to the others says little."""
        return [name for name, n in zip(self.languages, (self.ranks >= 0).sum(axis=0)) if n == RANKS]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The closest language and its closeness from 0 to 1; ties go to the first name."""
        own = most_frequent(*count_ngrams(text))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        place = np.searchsorted(self.grams, own)
        known = np.append(self.grams, -1)[place] == own
        ranks = self.ranks[np.where(known, place, len(self.grams))]
        apart = np.where(ranks < 0, RANKS, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (RANKS * len(own))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
        for language in sorted(set(languages)):
            found = [count_ngrams(texts[k]) for k in np.flatnonzero(languages == language)]
            grams, counts = _count(*(np.concatenate(x) for x in zip(*found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                ["language", "gram", "n"])


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   docs_per_language: int = 4000) -> Profiles:
    """Profiles of every language that labels a document.

    ``labelled`` rows without a language or text are ignored. At most about
    ``docs_per_language`` documents of a language are used, drawn by a hash of
    their text, so copies are drawn together or not at all.
    """
    rows = labelled.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text")).where(
        "language is not null and text is not null")
    held = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}  # a row a language
    if not held:
        return Profiles({})
    share = F.create_map(*[F.lit(x) for k, n in held.items() for x in (k, docs_per_language / n)])
    draw = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 30)) / F.lit(1 << 30)
    counts = (rows.where(draw < share[F.col("language")])
              .mapInArrow(_count_by_language, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= RANKS)
    ranked: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: r["rank"]):  # RANKS rows a language
        ranked.setdefault(row["language"], []).append(row["gram"])
    return Profiles(ranked)


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (closeness, 0 to 1) to every row, from its whole text.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if no language was learned. Columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts):
        import pandas as pd
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    return docs.withColumn("_found", predict(F.col(text_col))).select(*docs.columns, "_found.*")
