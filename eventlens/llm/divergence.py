"""How the wording of a language's sources differs from each other and from the language as a whole.

Identical texts are collapsed first: each is split into terms once, and its
counts are weighted by how often every source repeats it. Pairs of sources
are then compared term by term, but only where a source uses the term; all
other terms of a pair add the same amount each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.sources.sinks import materialise

# Shares are whole billionths.
SCALE = 1_000_000_000
# Terms are runs of ASCII letters and of all characters beyond ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
# Bytes of a text split at a time, and terms counted in a task before they are handed on.
BLOCK = 1 << 20
COUNTED = 1 << 19


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text, a block at a time."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class _Counts:
    """Uses of each term, and texts with it, per language and source."""

    def __init__(self):
        self.uses: dict[tuple, Counter] = {}
        self.docs: dict[tuple, Counter] = {}
        self.held = 0

    def add(self, text: bytes, language: str, copies: list[dict]) -> None:
        blocks = terms_of(text)
        uses = Counter(next(blocks, []))
        for block in blocks:
            uses.update(block)
        for copy in copies:
            key, times = (language, copy["source_no"]), copy["n"]
            total, docs = self.uses.setdefault(key, Counter()), self.docs.setdefault(key, Counter())
            before = len(total)
            for term, n in uses.items():
                total[term] += n * times
                docs[term] += times
            self.held += len(total) - before

    def rows(self) -> Iterator[pa.RecordBatch]:
        for (language, source_no), uses in self.uses.items():
            n, docs = len(uses), self.docs[language, source_no]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * n, pa.string()), pa.array([source_no] * n, pa.int32()),
                 pa.array(list(uses), pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()),
                 pa.array([docs[t] for t in uses], pa.int64())],
                ["lang", "source_no", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = _Counts()
    for batch in batches:
        texts = batch.column(0).cast(pa.binary())
        for text, language, copies in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            counts.add(text.as_py(), language, copies)
            if counts.held >= COUNTED:
                yield from counts.rows()
                counts = _Counts()
    yield from counts.rows()


def _collapsed(rows: DataFrame) -> DataFrame:
    """Each text of a language once, with the sources that hold it and how often (``copies``)."""
    keyed = rows.withColumn("h1", F.xxhash64("text")).withColumn("h2", F.xxhash64(F.lit(1), "text"))
    key = ["lang", "h1", "h2"]
    copies = (keyed.groupBy(*key, "source_no").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*key).agg(F.collect_list(F.struct("source_no", "n")).alias("copies")))
    return keyed.groupBy(*key).agg(F.first("text").alias("text")).join(copies, key).select("text", "lang", "copies")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in whole billionths, one use added to every term, and one billionth so that none is 0."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return F.call_function("div", part, (total + terms).cast("decimal(19,0)")) + 1


def _surprise(p, q):
    """Squared difference of two shares over the second, rounded down (shares are below two to the 31st)."""
    return (p - q) * (p - q) // q


def _pair_sums(unused: dict[str, np.ndarray]):
    """Sums over terms of what each pair of sources adds to the value of terms that neither uses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for language, source_no, p in zip(*(c.to_pylist() for c in batch.columns)):
                base = unused[language]
                total = sums.setdefault(language, np.zeros((len(base), len(base)), np.int64))
                used, p = np.array(source_no), np.array(p, np.int64)
                now = base.copy()
                now[used] = p
                # The term's row and column of each source that uses it; all other pairs keep their value.
                total[used] += _surprise(p[:, None], now) - _surprise(base[used][:, None], base)
                rest = np.ones(len(base), bool)
                rest[used] = False
                total[np.ix_(rest, used)] += (_surprise(base[rest][:, None], p)
                                              - _surprise(base[rest][:, None], base[used]))
        for language, total in sums.items():
            a, b = (x.ravel() for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                 pa.array(total.ravel())], ["lang", "source_no", "other_no", "more"])
    return run


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``min_docs`` of its documents hold.

    A source's share of a term is smoothed by one use; the surprise of a share
    p over a share q is (p - q)^2 / q. Returned rows, by ``part``: ``pair``
    has for each source every other one (``item``) with the summed surprise
    over all terms; ``term`` has each source's most surprising terms over its
    language, up to ``top_terms``, only those it uses more. ``rank`` counts
    from 1 per source and part by descending ``value``, ties by item.

    Null texts, languages and sources count as empty ones. A language without
    kept terms has pairs of value 0. Repeated rows count each; other columns
    are ignored. The sources of a language are held in memory, since the
    result has a row for each pair of them.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    languages = rows.groupBy("lang").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    languages = materialise(spark, languages, "divergence", "languages")  # a row a language
    numbered = languages.select("lang", F.posexplode("sources").alias("source_no", "source"))

    counts = (_collapsed(rows.join(F.broadcast(numbered), ["lang", "source"]))
              .mapInArrow(_count_terms, "lang string, source_no int, term string, n long, docs long")
              .groupBy("lang", "term", "source_no").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                           F.collect_list(F.struct("source_no", "n")).alias("uses"))
              .where(F.col("docs") >= min_docs).drop("docs"))
    kept = materialise(spark, counts, "divergence", "terms")

    # A row a source: its uses of kept terms, the language's, and the number of kept terms.
    held = kept.select("lang", F.inline("uses")).groupBy("lang", "source_no").agg(F.sum("n").alias("total"))
    whole = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    zero = lambda *names: [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names]
    sources = materialise(spark, numbered.join(held, ["lang", "source_no"], "left").join(whole, "lang", "left").select(
        "lang", "source", "source_no", *zero("total", "lang_total", "terms")), "divergence", "sources")
    unused = (sources.where("terms > 0").withColumn("p", share(F.lit(0), F.col("total"), F.col("terms")))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source_no", "p"))).alias("p")))
    unused = {r["lang"]: np.array([x["p"] for x in r["p"]], np.int64) for r in unused.collect()}

    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses")).join(
        F.broadcast(sources), ["lang", "source_no"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    by_value = Window.partitionBy("lang", "source_no").orderBy(F.desc("value"), "item")
    surprise = lambda p, q: F.call_function("div", (p - q) * (p - q), q)
    terms = (used.withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("p > q")
             .select("lang", "source", "source_no", F.lit("term").alias("part"), F.col("term").alias("item"),
                     surprise(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))

    more = (used.groupBy("lang", "term").agg(F.collect_list("source_no").alias("source_no"), F.collect_list("p").alias("p"))
            .select("lang", "source_no", "p")
            .mapInArrow(_pair_sums(unused), "lang string, source_no int, other_no int, more long")
            .groupBy("lang", "source_no", "other_no").agg(F.sum("more").alias("more")))
    base = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))
    own = sources.select("lang", "source", "source_no", "terms", base.alias("p"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("source_no").alias("other_no"), base.alias("q"))
    pairs = (own.join(F.broadcast(others), "lang").where("source_no <> other_no")
             .join(more, ["lang", "source_no", "other_no"], "left")
             .withColumn("value", F.coalesce(F.col("terms") * surprise(F.col("p"), F.col("q")), F.lit(0))
                         + F.coalesce("more", F.lit(0)))
             .select("lang", "source", "source_no", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(by_value)))
    return pairs.unionByName(terms).drop("source_no")
