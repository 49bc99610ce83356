"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest reference vectors (pivots) in order of
closeness. Inverted lists hold the vectors by pivot; vectors that meet in a
list and share enough pivots are candidates, whose cosine is then computed in
double precision.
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
from eventlens.sources.sinks import materialise

# Vectors of one list that are compared in a task at a time.
BLOCK_ROWS = 1500
# Columns in which shared pivots are counted; more pivots are folded into them.
FOLD = 256


def choose_pivots(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the unit vectors, none closer than a cosine of 0.7 to an earlier one."""
    chosen = np.empty((0, vectors.shape[1]))
    for v in vectors:
        if len(chosen) == most:
            break
        if not len(chosen) or (chosen @ v).max() < 0.7:
            chosen = np.vstack([chosen, v])
    return chosen


def _fit(vectors: DataFrame, n: int, max_pivots: int) -> dict[int, np.ndarray]:
    """Pivots for each vector length, from a hashed sample of at most twice as many vectors."""
    wanted = min(max_pivots, max(16, 2 * math.isqrt(n)))
    sample = vectors.orderBy(F.xxhash64("vec"), "vec").limit(2 * wanted).select("vec").toArrow()
    by_length: dict[int, list] = {}
    for v in sample.column("vec").to_pylist():
        by_length.setdefault(len(v), []).append(v)
    units = {k: np.array(v, np.float64) for k, v in by_length.items()}
    return {k: choose_pivots(v / np.linalg.norm(v, axis=1, keepdims=True), wanted) for k, v in units.items()}


def _describe(pivots, nearest: int):
    """Add each vector's ``nearest`` pivots, closest first; pivot 0 stands in for lengths without pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for v in batch.column("vec").to_pylist():
                known = pivots.value.get(len(v))
                close = np.zeros(1) if known is None else known @ np.array(v, np.float64)
                found.append(np.argsort(-close, kind="stable")[:nearest].astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "pivots"])
    return run


def _compare(threshold: float, shared: int):
    def run(unit: pa.Table) -> pa.Table:
        ids, copies = unit.column("id").to_numpy(), unit.column("copies").to_numpy()
        pivots = np.array(unit.column("pivots").to_pylist(), np.int32)
        vectors = np.array(unit.column("vec").to_pylist(), np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        low, high = unit.column("low")[0].as_py(), unit.column("high")[0].as_py()
        left, right = to_compare(unit.column("block").to_numpy(), low, high)
        marks = np.zeros((len(ids), FOLD), np.float32)
        np.add.at(marks, (np.arange(len(ids))[:, None], pivots % FOLD), 1)
        candidate = marks[left] @ marks[right].T >= min(shared, pivots.shape[1])
        if low == high:
            candidate &= np.arange(len(left))[:, None] < np.arange(len(right))
        a, b = np.nonzero(candidate & (vectors[left] @ vectors[right].T >= threshold))
        a, b = left[a], right[b]
        pivot, first = unit.column("pivot")[0].as_py(), []
        for at in range(0, len(a), 1 << 16):  # a pair counts in the list of its lowest shared pivot
            pa_, pb_ = pivots[a[at:at + (1 << 16)]], pivots[b[at:at + (1 << 16)]]
            common = (pa_[:, :, None] == pb_[:, None, :]).any(axis=2)
            first.append(np.where(common, pa_, np.iinfo(np.int32).max).min(axis=1) == pivot)
        if first:
            keep = np.concatenate(first)
            a, b = a[keep], b[keep]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        found = links > 0
        return pa.table({"id": ids[found], "root": local_roots(ids, a, b)[found], "links": links[found]})

    return run


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, nearest: int = 8, shared: int = 2,
                           max_pivots: int = 4096) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own id). No pair below the
    threshold is linked; a pair is found if its vectors share ``shared`` of
    their ``nearest`` pivots. At most ``max_pivots`` pivots are chosen from a
    sample, every vector is indexed.

    Null or zero vectors and those with a null or non-finite component link
    with nothing, and vectors of different lengths do not link. Equal vectors
    are compared once and counted in full. Rows with a null id are returned
    without links; rows that repeat an id count as separate vectors.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vec", lambda x: x != 0)
    usable = F.coalesce(F.col("id").isNotNull() & finite & nonzero, F.lit(False))
    distinct = materialise(spark, rows.where(usable).groupBy("vec")
                           .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    n = distinct.count()
    links = spark.createDataFrame([], "id long, root long, links long")
    if n:
        pivots = spark.sparkContext.broadcast(_fit(distinct, n, max_pivots))
        described = materialise(spark, distinct.mapInArrow(
            _describe(pivots, nearest), "vec array<double>, id long, copies long, pivots array<int>"), "described")
        lists = described.withColumn("length", F.size("vec")).withColumn("pivot", F.explode("pivots"))
        sizes = lists.groupBy("length", "pivot").agg(F.count("*").alias("weight")).where("weight > 1")
        links = materialise(spark, block_pairs(lists, ["length", "pivot"], sizes, BLOCK_ROWS)
                            .groupBy("length", "pivot", "low", "high")
                            .applyInArrow(_compare(threshold, shared), "id long, root long, links long"), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, "id", "left")
             .select("vec", F.col("id").alias("first"), "copies", "links", "component"))
    result = (rows.withColumn("vec", F.when(usable, F.col("vec"))).join(found, "vec", "left")
              .select(F.col("id").alias(id_col),
                      (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                      F.coalesce("component", "first", "id").alias("component_id")))
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
