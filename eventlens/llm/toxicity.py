"""Toxicity scores from a factorization machine over hashed words.

The model adds up a weight per word and a product of factor vectors per pair
of words, so it learns pairs that are toxic only together. It is fitted on a
bounded, balanced sample inside one task; scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import text_batches, word_hashes

# Words are hashed into 2**TERM_BITS terms.
TERM_BITS = 20
# Value of a term that a document holds, however often and however long the text is.
PRESENT = 0.1


def hashed_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct hashed words of each whole text."""
    found = []
    for begin, end in text_batches(texts):
        words, at = word_hashes(texts[begin:end])
        terms = (words >> np.uint64(64 - TERM_BITS)).astype(np.int32)
        found += [np.unique(terms[at[k]:at[k + 1]]) for k in range(end - begin)]
    return found


@dataclass
class FactorizationMachine:
    """Bias, and for each of the ascending ``terms`` a weight and a factor vector."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability of the positive label, from a document's distinct terms."""
        place = np.searchsorted(self.terms, terms)
        known = place[np.append(self.terms, -1)[place] == terms]
        if not len(known):
            return float(1 / (1 + np.exp(-self.bias)))
        v = self.factors[known] * PRESENT
        z = self.bias + self.weights[known].sum() * PRESENT + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_machine(docs: list[np.ndarray], labels: np.ndarray, positive_share: float, factors: int = 4,
                min_docs: int = 8, epochs: int = 15, rate: float = 2.0, factor_rate: float = 0.2,
                sparsity: float = 0.003, decay: float = 0.01, batch: int = 64, seed: int = 1) -> FactorizationMachine:
    """Fit by AdaGrad on the log loss, with an L1 penalty on the weights and an L2 penalty on the factors.

    Terms in fewer than ``min_docs`` documents are left out. Factors learn
    more slowly than weights, so that pairs explain only what single words do
    not. The bias is moved from the share of positives in ``labels`` to
    ``positive_share``.
    """
    rng = np.random.default_rng(seed)
    terms, held = np.unique(np.concatenate([np.empty(0, np.int32), *docs]), return_counts=True)
    terms = terms[held >= min_docs]
    own = []
    for d in docs:
        place = np.searchsorted(terms, d)
        own.append(place[np.append(terms, -1)[place] == d])
    y = labels.astype(np.float64)
    odds = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    bias = odds
    w, v = np.zeros(len(terms)), rng.standard_normal((len(terms), factors)) * 0.05
    w_squares, v_squares = np.full(w.shape, 1e-4), np.full(v.shape, 1e-4)
    used = np.flatnonzero([len(d) > 0 for d in own])
    for _ in range(epochs):
        order = rng.permutation(used)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            lengths = np.array([len(own[k]) for k in rows])
            term, begins = np.concatenate([own[k] for k in rows]), np.cumsum(lengths) - lengths
            vx = v[term] * PRESENT
            sums = np.add.reduceat(vx, begins)
            pairs = 0.5 * ((sums ** 2).sum(axis=1) - np.add.reduceat((vx ** 2).sum(axis=1), begins))
            z = bias + np.add.reduceat(w[term], begins) * PRESENT + pairs
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]
            bias -= 0.1 * rate * error.mean()
            ex = np.repeat(error, lengths) * PRESENT
            touched, place = np.unique(term, return_inverse=True)
            slope = np.bincount(place, ex)
            w_squares[touched] += slope ** 2
            step = rate / np.sqrt(w_squares[touched])
            moved = w[touched] - step * slope
            w[touched] = np.sign(moved) * np.maximum(0, np.abs(moved) - sparsity * step)
            pull = ex[:, None] * (np.repeat(sums, lengths, axis=0) - vx)
            slopes = np.stack([np.bincount(place, pull[:, f]) for f in range(factors)], axis=1)
            v_squares[touched] += slopes ** 2
            v[touched] -= factor_rate * (slopes + decay * v[touched]) / np.sqrt(v_squares[touched])
    share = min(max(positive_share, 1e-6), 1 - 1e-6)
    return FactorizationMachine(float(bias - odds + np.log(share / (1 - share))), terms, w, v)


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashed_terms(batch.column(0).to_pylist()), pa.list_(pa.int32())), batch.column(1)],
            ["terms", "label"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", docs_per_label: int = 8000) -> FactorizationMachine:
    """Learn from documents with a text and a label of 0 or 1; other rows of both tables are ignored.

    At most about ``docs_per_label`` labels of each kind are used, drawn by a
    hash of the id, so only a bounded table meets the documents. Without any
    label every score is 0; with one kind only, or no labelled text, scores
    are that kind's share.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return FactorizationMachine(-30.0, np.empty(0, np.int32), np.empty(0), np.empty((0, 1)))
    draw = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    quota = F.when(F.col("label") == 1, docs_per_label / max(1, counts.get(1, 0))).otherwise(
        docs_per_label / max(1, counts.get(0, 0)))
    share = counts.get(1, 0) / sum(counts.values())

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("drawn", "ascending")])
        terms = [np.asarray(t, np.int32) for t in sample.column("terms").to_pylist()]
        m = fit_machine(terms, sample.column("label").to_numpy(), share)
        return pa.table({"bias": [m.bias], "terms": [m.terms.tobytes()], "weights": [m.weights.tobytes()],
                         "factors": [m.factors.tobytes()]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    fitted = (texts.join(F.broadcast(rows.where(draw < quota)), "id").select("text", "label").mapInArrow(_terms_of, "terms array<int>, label int")
              .withColumn("drawn", F.xxhash64("terms")).withColumn("all", F.lit(True)).groupBy("all")
              .applyInArrow(fit, "bias double, terms binary, weights binary, factors binary")).first()
    if fitted is None:
        return FactorizationMachine(float(np.log((share + 1e-6) / (1 - share + 1e-6))), np.empty(0, np.int32),
                                    np.empty(0), np.empty((0, 1)))
    terms = np.frombuffer(fitted["terms"], np.int32)
    return FactorizationMachine(fitted["bias"], terms, np.frombuffer(fitted["weights"]),
                                np.frombuffer(fitted["factors"]).reshape(len(terms), -1 if len(terms) else 1))


def toxicity_score(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text") -> Column:
    """Column of the toxicity probability (0 to 1) of each whole text.

    A null text, and one without a known word, gets the score that the bias
    alone gives: the share of toxic documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        return pd.Series([shared.value.score(t) for t in hashed_terms(texts.tolist())], dtype="float64")

    return score(F.col(text_col))
