"""The recommender: a truncated SVD of the binary user × event add matrix.

Plan, for a matrix A of U users and E events with nnz cells:

1. The cells (canonical first adds) are checkpointed to the session's shared
   checkpoint folder, cutting the lineage back to the full log.
2. Each row of the matrix becomes one sparse vector in the JVM
   (``CountVectorizer`` indexes the columns), oriented so that the columns
   are the smaller dimension; MLlib's ``RowMatrix`` gives the top-k
   singular values and right singular vectors, from a one-pass Gramian for
   narrow matrices or from ARPACK's distributed matrix-vector passes
   otherwise. Only the k factor vectors -- which the SVD returns to the
   driver anyway -- are ever local.
3. The rank-k reconstruction is U_k Σ_k V_kᵀ = A V Vᵀ, so a user's factor is
   the sum of the V rows of the events they added: a join and a grouped sum,
   unrolled over k so it stays in generated code.
4. Scores are dot products of a user factor with event factors. They are
   never materialised as rows: both sides are packed into blocks of bounded
   size, every block of users meets every block of events in some task, and
   only the extremes, or the pairs above the threshold, leave it.
"""

from __future__ import annotations

import math
import threading
from dataclasses import dataclass, replace
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import activity, catalog as catalog_ops
from eventlens.functions.timefmt import ts_lit
from eventlens.operators.keys import rank_by_hash
from eventlens.schemas import ANONYMOUS
from eventlens.session import checkpoint_dir

# Users and events packed into one block, on average.
USERS_PER_BLOCK, EVENTS_PER_BLOCK = 2048, 65536
# Sets of tags packed into one block, and tags whose counts are held at once while sets are scored.
SETS_PER_BLOCK, TAGS_AT_ONCE = 4096, 1024
# Largest user × event score block materialised inside one Python task.
SCORE_BLOCK_CELLS = 1_000_000
# Up to this many columns the Gramian AᵀA (n × n) is summed in one distributed
# pass and decomposed on the driver; wider matrices use distributed ARPACK.
GRAMIAN_MAX_COLUMNS = 4096
# ARPACK keeps its state between steps in static fields of the JVM, so fits submitted from several threads take turns.
ARPACK_TURN = threading.Lock()
# Each of its hundreds of steps is one pass over the matrix; a task of a pass takes about this many cells.
CELLS_PER_TASK = 1_000_000
# A score range narrower than this gives no recommendations.
MIN_SCORE_RANGE = 1e-9


def interaction_cells(canonical: DataFrame) -> DataFrame:
    """Distinct non-zero cells (user_id, event_id) of the add matrix."""
    return canonical.select("user_id", "event_id").distinct()


def matrix_shape(cells: DataFrame) -> tuple[int, int]:
    """(users, events) of the matrix; two scalars reach the driver."""
    r = cells.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("event_id").alias("e")).first()
    return int(r["u"]), int(r["e"])


def interaction_matrix(cells: DataFrame) -> DataFrame:
    """Non-zero cells with value 1.0 and the matrix's dimensions on every row."""
    n_users, n_events = matrix_shape(cells)
    return cells.select("user_id", "event_id", F.lit(1.0).alias("value"),
                        F.lit(n_users).cast("bigint").alias("n_users"),
                        F.lit(n_events).cast("bigint").alias("n_events"))


def effective_rank(k: int, n_users: int, n_events: int) -> int:
    """The SVD rank actually used: below the smaller dimension."""
    return min(k, min(n_users, n_events) - 1)


@dataclass
class SvdModel:
    """Top-k factorisation of the add matrix."""
    k: int
    sigma: list[float]
    factors: DataFrame            # event_id, v0..v{k-1}: rows of V
    n_users: int
    n_events: int


def _component_cols(k: int) -> list[str]:
    return [f"v{j}" for j in range(k)]


def _top_eigen(gram: np.ndarray, k: int) -> tuple[list[float], np.ndarray]:
    """Top-k right singular vectors and values from the Gramian AᵀA."""
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1][:k]
    sigma = [float(math.sqrt(max(v, 0.0))) for v in vals[order]]
    return sigma, vecs[:, order]


def _sparse_rows(cells: DataFrame, row_key: str, col_key: str, n_cols: int) -> tuple[DataFrame, list[str]]:
    """One sparse 0/1 vector per row key, built in the JVM, and the column ids in vector order.

    ``CountVectorizer`` indexes the column ids (a distributed count; the
    vocabulary is the matrix's smaller dimension) and writes each row's
    vector; MLlib's RowMatrix then reads the vector column directly, so no
    matrix row passes through Python.
    """
    from pyspark.ml.feature import CountVectorizer
    from pyspark.mllib.util import MLUtils

    lists = cells.groupBy(row_key).agg(F.collect_list(F.col(col_key).cast("string")).alias("_cols"))
    cv = CountVectorizer(inputCol="_cols", outputCol="_vec", binary=True, minDF=1.0,
                         vocabSize=max(1, n_cols)).fit(lists)
    vectors = MLUtils.convertVectorColumnsFromML(cv.transform(lists).select("_vec"), "_vec")
    return vectors, list(cv.vocabulary)


def fit_svd(spark: SparkSession, cells: DataFrame, k: int,
            shape: tuple[int, int] | None = None) -> SvdModel | None:
    """Truncated SVD of the binary matrix given by its cells; None when k < 1.

    The matrix is oriented so that its columns are the smaller dimension n.
    When n is at most ``GRAMIAN_MAX_COLUMNS``, one pass sums each row's
    outer product into a packed n × n Gramian (combined by a tree
    aggregation) whose eigen-decomposition gives the singular values and
    the right singular vectors exactly; wider matrices use ``computeSVD``
    (ARPACK over distributed matrix-vector products, driver state O(n · k)).
    If the columns are users, the event factors follow as V = Aᵀ U Σ⁻¹,
    one join and grouped sum over the cells.
    """
    from pyspark.mllib.linalg.distributed import RowMatrix

    n_users, n_events = shape or matrix_shape(cells)
    k = effective_rank(k, n_users, n_events)
    if k < 1:
        return None
    events_are_columns = n_events <= n_users
    row_key, col_key = ("user_id", "event_id") if events_are_columns else ("event_id", "user_id")
    n_rows, n_cols = (n_users, n_events) if events_are_columns else (n_events, n_users)
    vectors, vocabulary = _sparse_rows(cells, row_key, col_key, n_cols)
    if n_cols > GRAMIAN_MAX_COLUMNS:
        vectors = vectors.repartition(math.ceil(cells.count() / CELLS_PER_TASK))
    vectors = vectors.persist()
    try:
        matrix = RowMatrix(vectors, numRows=n_rows, numCols=n_cols)
        if n_cols <= GRAMIAN_MAX_COLUMNS:
            sigma, w = _top_eigen(matrix.computeGramianMatrix().toArray(), k)
        else:
            with ARPACK_TURN:
                svd = matrix.computeSVD(k, computeU=False)
            sigma = [float(x) for x in svd.s.toArray()]
            w = svd.V.toArray()
    finally:
        vectors.unpersist()
    # Rank-deficient matrices return fewer components; the rest are zero.
    if w.shape[1] < k:
        w = np.hstack([w, np.zeros((w.shape[0], k - w.shape[1]))])
        sigma = sigma + [0.0] * (k - len(sigma))
    cols = _component_cols(k)
    schema = T.StructType([T.StructField(col_key, T.StringType())] +
                          [T.StructField(c, T.DoubleType()) for c in cols])
    pdf = pd.DataFrame(w, columns=cols)
    pdf.insert(0, col_key, vocabulary)
    side = spark.createDataFrame(pdf, schema=schema)
    if events_are_columns:
        factors = side.select(F.col("event_id").cast("long").alias("event_id"), *cols)
    else:
        # V = Aᵀ U Σ⁻¹: each event's factor is the sum of its users' U rows, scaled.
        top = max(sigma) if sigma else 0.0
        inv = [1.0 / x if x > 1e-12 * max(top, 1e-300) else 0.0 for x in sigma]
        factors = (cells.join(side, "user_id").groupBy("event_id")
                   .agg(*[(F.sum(c) * F.lit(inv[j])).alias(c) for j, c in enumerate(cols)]))
    return SvdModel(k, sigma, factors.checkpoint(eager=True), n_users, n_events)


def user_factors(cells: DataFrame, model: SvdModel) -> DataFrame:
    """Row u of A V: the sum of the factor rows of the user's events."""
    cols = _component_cols(model.k)
    return (cells.join(model.factors, "event_id")
            .groupBy("user_id").agg(*[F.sum(c).alias(c) for c in cols]))


def _blocks(factors: DataFrame, key: str, k: int, n: int, per_block: int, name: str) -> DataFrame:
    """Factor rows packed into about ``n / per_block`` rows: ``name`` is an array of (id, v)."""
    block = F.pmod(F.xxhash64(key), F.lit(max(1, math.ceil(n / per_block))))
    row = F.struct(F.col(key).alias("id"), F.array(*_component_cols(k)).alias("v"))
    return factors.groupBy(block.alias("_block")).agg(F.collect_list(row).alias(name)).select(name)


def _met_blocks(users: DataFrame, events: DataFrame, model: SvdModel) -> DataFrame:
    """Every block of users beside every block of events; a row is a block pair, not a pair."""
    return _blocks(users, "user_id", model.k, model.n_users, USERS_PER_BLOCK, "users").crossJoin(
        _blocks(events, "event_id", model.k, model.n_events, EVENTS_PER_BLOCK, "events"))


def _scores(batches, ranks: list[int]):
    """(rank, user ids, event ids, scores) of each block pair, some users at a time.

    Scores of a higher rank add their further components to those of a lower.
    """
    def side(column, k):
        rows = column[k].values
        v = rows.field("v").flatten().to_numpy()
        return rows.field("id"), v.reshape(len(rows), -1)

    for batch in batches:
        for k in range(batch.num_rows):
            (users, f), (events, v) = side(batch.column("users"), k), side(batch.column("events"), k)
            step = max(1, SCORE_BLOCK_CELLS // len(v))
            for i in range(0, len(f), step):
                done, scores = 0, np.zeros((len(f[i:i + step]), len(v)))
                for rank in sorted(ranks):
                    scores += f[i:i + step, done:rank] @ v[:, done:rank].T
                    done = rank
                    yield rank, users[i:i + step], events, scores


def score_extremes(users: DataFrame, model: SvdModel, ranks: list[int]) -> dict[int, tuple[float, float]]:
    """Least and greatest reconstructed score over every user × event cell, for each rank."""
    def extremes(batches):
        for rank, _, _, scores in _scores(batches, ranks):
            yield pa.RecordBatch.from_pydict({"rank": [rank], "lo": [scores.min()], "hi": [scores.max()]})

    found = _met_blocks(users, model.factors, model).mapInArrow(extremes, "rank long, lo double, hi double")
    return {r["rank"]: (r["lo"], r["hi"])
            for r in found.groupBy("rank").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()}


def scored_pairs_above(users: DataFrame, events: DataFrame, model: SvdModel,
                       extremes: dict[int, tuple[float, float]], threshold: float) -> DataFrame:
    """(rank, user_id, event_id, score) where the scaled score exceeds the threshold.

    ``events`` are the factor rows to score; only the found pairs leave the tasks.
    """
    def above(batches):
        for rank, users_, events_, scores in _scores(batches, list(extremes)):
            lo, hi = extremes[rank]
            scaled = (scores - lo) / (hi - lo)
            r, c = np.nonzero(scaled > threshold)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(r), rank)), users_.take(pa.array(r)), events_.take(pa.array(c)),
                 pa.array(scaled[r, c])], ["rank", "user_id", "event_id", "score"])

    return _met_blocks(users, events, model).mapInArrow(above, "rank long, user_id string, event_id long, score double")


@dataclass
class RecommenderRun:
    """Everything a recommender run computes, for reports and tests."""
    cells: DataFrame
    model: SvdModel | None
    min_score: float | None
    max_score: float | None
    recommendations: DataFrame


def candidate_events(selections: DataFrame, catalog: DataFrame, as_of: datetime,
                     min_actions: int, recency_days: float) -> DataFrame:
    """Upcoming first-copy events added by at least one modelled user, with their user count."""
    canonical = activity.canonical_adds(selections, as_of, min_actions, recency_days)
    upcoming = catalog_ops.upcoming_events(catalog, as_of).select(F.col("id").alias("event_id"))
    return (canonical.join(upcoming, "event_id", "left_semi")
            .groupBy("event_id").agg(F.count_distinct("user_id").alias("n_users")))


def run_recommender(spark: SparkSession, selections: DataFrame, catalog: DataFrame, as_of: datetime,
                    min_actions: int, recency_days: float, k: int, threshold: float,
                    pair_firsts: DataFrame | None = None, first_copies: DataFrame | None = None
                    ) -> RecommenderRun:
    """Model the active users' adds and pick unadded upcoming events above the threshold.

    ``pair_firsts`` (per-pair first adds) and ``first_copies`` (the catalog
    with copies collapsed) do not depend on ``as_of``; a caller fitting many
    run times passes them precomputed so the log is aggregated once.
    """
    return run_ranks(spark, selections, catalog, as_of, min_actions, recency_days, [k], threshold,
                     pair_firsts, first_copies)[k]


def run_ranks(spark: SparkSession, selections: DataFrame, catalog: DataFrame, as_of: datetime, min_actions: int,
              recency_days: float, ranks: list[int], threshold: float, pair_firsts: DataFrame | None = None,
              first_copies: DataFrame | None = None) -> dict[int, RecommenderRun]:
    """:func:`run_recommender` for several ranks, from one factorisation at the largest.

    The factors of a smaller rank are the leading ones of a larger.
    """
    checkpoint_dir(spark)
    empty = spark.createDataFrame([], "user_id string, event_id long, score double")
    if pair_firsts is None:
        pair_firsts = activity.pair_first_adds(selections)
    if first_copies is None:
        first_copies = catalog_ops.dedupe_catalog_copies(catalog)
    canonical = activity.canonical_from(pair_firsts, as_of, min_actions, recency_days)
    cells = interaction_cells(canonical).checkpoint(eager=True)
    n_users, n_events = matrix_shape(cells)
    whole = fit_svd(spark, cells, max(ranks), (n_users, n_events)) if n_users >= 2 and n_events >= 2 else None
    if whole is None:
        return dict.fromkeys(ranks, RecommenderRun(cells, None, None, None, empty))
    users = user_factors(cells, whole).checkpoint(eager=True)
    used = {k: effective_rank(k, n_users, n_events) for k in ranks}
    extremes = score_extremes(users, whole, sorted(set(used.values())))
    wide = {rank: x for rank, x in extremes.items() if x[1] - x[0] >= MIN_SCORE_RANGE}
    recs = None
    if wide:
        upcoming = first_copies.filter(F.col("start_time") > ts_lit(as_of)).select(F.col("id").alias("event_id"))
        candidates = whole.factors.join(upcoming, "event_id", "left_semi")
        recs = scored_pairs_above(users, candidates, whole, wide, threshold).join(
            cells, ["user_id", "event_id"], "left_anti")
        recs = recs.checkpoint(eager=True) if len(ranks) > 1 else recs
    return {k: RecommenderRun(cells, replace(whole, k=rank, sigma=whole.sigma[:rank]), *extremes[rank],
                              recs.filter(F.col("rank") == rank).select("user_id", "event_id", "score")
                              if rank in wide else empty)
            for k, rank in used.items()}


def recommendation_counts(recs: DataFrame) -> DataFrame:
    """Users given at least one recommendation, and pairs made."""
    return recs.agg(F.count_distinct("user_id").alias("n_users"),
                    F.count(F.lit(1)).alias("n_pairs"))


def assign_ab(users: DataFrame, accounts: DataFrame, seed: int | str, model_version: str) -> DataFrame:
    """Treat exactly floor(n / 2) of the n subscribed users, chosen by a seeded hash.

    The seed and version salt the hash, so a rerun gives the same split and
    another version a different one. Unsubscribed and unknown users are control.
    """
    subscribed = users.join(
        accounts.filter(F.col("recommendation_subscribed").eqNullSafe(True)).select(F.col("id").alias("user_id")),
        "user_id", "left_semi")
    n = subscribed.count()
    treated = (rank_by_hash(subscribed, f"{seed}:{model_version}", ["user_id"], "_rank")
               .filter(F.col("_rank") <= n // 2).select("user_id", F.lit(True).alias("_t")))
    return (users.join(treated, "user_id", "left")
            .select("user_id", F.coalesce(F.col("_t"), F.lit(False)).alias("test_flag")))


def recommendation_rows(recs: DataFrame, stamp: datetime, model_version: str) -> DataFrame:
    """Stored form of a run's pairs: no score, one whole-second stamp and the version."""
    return recs.select("user_id", "event_id", ts_lit(stamp).alias("date_added"),
                       F.lit(model_version).alias("model_version"))


def ab_rows(split: DataFrame, stamp: datetime, model_version: str) -> DataFrame:
    """Stored form of an A/B split."""
    return split.select("user_id", "test_flag", ts_lit(stamp).alias("date_added"),
                        F.lit(model_version).alias("model_version"))


# Topic lists of an event; their pieces are its tags.
TAG_COLUMNS = ["policy_topics", "academic_areas", "geographic_regions", "degrees_programs", "centers_initiatives"]


def event_tags(catalog: DataFrame) -> DataFrame:
    """(event_id, tag): the distinct topics of each event, without case and outer white space."""
    lists = F.concat_ws(",", *TAG_COLUMNS)
    tags = F.array_distinct(F.transform(F.split(lists, "[,;]"), lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", ""))))
    return catalog.select(F.col("id").alias("event_id"), F.explode(tags).alias("tag")).filter("tag <> ''")


def _best_sets_of_blocks(likes: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """(user_id, set_id, start, score): each user's ``n`` best sets of tags in every block of sets.

    ``likes`` counts a user's events by tag, and a set scores the sum over its tags.
    """
    checkpoint_dir(likes.sparkSession)
    users = likes.groupBy("user_id").agg(F.collect_list(F.struct("tag", "events")).alias("likes")).checkpoint()
    sets = sets.checkpoint()

    def blocks(rows, key, per_block, name):
        count = max(1, math.ceil(rows.count() / per_block))
        return (rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(count))).repartition(count, "_block")
                .groupBy("_block").agg(F.array_sort(F.collect_list(F.struct(*rows.columns))).alias(name)).select(name))

    def counts(lists, tags, values, vocabulary, first, last):
        """Matrix of a list's values by tag, for some of the tags."""
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        tag = pc.fill_null(pc.index_in(tags, value_set=vocabulary), -1).to_numpy()
        here = (tag >= first) & (tag < last)
        out = np.zeros((len(lists), last - first))
        np.add.at(out, (row[here], tag[here] - first), values[here])
        return out

    def best(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                people, found = batch.column("users")[i].values, batch.column("sets")[i].values
                tags = found.field("tags")
                vocabulary = tags.flatten().unique()
                step = max(1, SCORE_BLOCK_CELLS // len(found))
                for k in range(0, len(people), step):
                    some = people.slice(k, step)
                    liked = some.field("likes")
                    scores = np.zeros((len(some), len(found)))
                    for first in range(0, len(vocabulary), TAGS_AT_ONCE):
                        span = vocabulary, first, min(first + TAGS_AT_ONCE, len(vocabulary))
                        of_users = counts(liked, liked.flatten().field("tag"), liked.flatten().field("events").to_numpy(), *span)
                        scores += of_users @ counts(tags, tags.flatten(), np.ones(len(tags.flatten())), *span).T
                    # Sets lie in order of their start and id, which decides between equal scores.
                    order = np.arange(len(found)) - scores * len(found)
                    top = np.argpartition(order, n - 1, axis=1)[:, :n] if n < len(found) else np.argsort(order, axis=1)
                    user, place = np.repeat(np.arange(len(some)), top.shape[1]), top.ravel()
                    score = scores[user, place].astype("int64")
                    user, place, score = user[score > 0], pa.array(place[score > 0]), score[score > 0]
                    yield pa.RecordBatch.from_arrays(
                        [some.field("user_id").take(pa.array(user)), found.field("set_id").take(place),
                         found.field("start").take(place), pa.array(score)], ["user_id", "set_id", "start", "score"])

    pairs = blocks(users, "user_id", USERS_PER_BLOCK, "users").crossJoin(blocks(sets, "set_id", SETS_PER_BLOCK, "sets"))
    return pairs.mapInArrow(best, "user_id string, set_id long, start timestamp_ntz, score long")


def recommend_unadded_events(first_adds: DataFrame, catalog: DataFrame, as_of: datetime, n: int) -> DataFrame:
    """Up to ``n`` upcoming events nobody has added, for each user, by the topics of the events they added.

    A candidate scores one for each of its tags on each of the user's events.
    Candidates with the same tags score alike for everybody, so only the ``n``
    earliest of them can be chosen: users meet sets of tags, not events. They
    meet in blocks, and only each user's best sets of a block leave its task.
    """
    tags = event_tags(catalog)
    likes = (first_adds.select("user_id", "event_id").join(tags, "event_id")
             .groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("events")))
    fresh = catalog_ops.upcoming_events(catalog, as_of).withColumnRenamed("id", "event_id").join(
        first_adds.select("event_id").distinct(), "event_id", "left_anti")
    first = F.array_sort(F.collect_list(F.struct("start_time", "event_id")))
    earliest = Window.partitionBy("tags").orderBy("start_time", "event_id")
    sets = (fresh.join(tags.groupBy("event_id").agg(F.array_sort(F.collect_list("tag")).alias("tags")), "event_id")
            .withColumn("_place", F.row_number().over(earliest)).filter(F.col("_place") <= n)
            .groupBy("tags").agg(first.alias("events"))
            .withColumns({"set_id": F.col("events")[0]["event_id"], "start": F.col("events")[0]["start_time"]}))
    # A user's best events lie in their best sets, ranked by each set's earliest event.
    best_sets = Window.partitionBy("user_id").orderBy(F.desc("score"), "start", "set_id")
    scores = (_best_sets_of_blocks(likes, sets.select("start", "set_id", "tags"), n)
              .withColumn("_place", F.row_number().over(best_sets)).filter(F.col("_place") <= n))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "start_time", "event_id")
    return (scores.join(sets.select("set_id", "events"), "set_id").select("user_id", "score", F.inline("events"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("user_id", "rank", "event_id", "score"))


def popular_picks(pair_firsts: DataFrame, first_copies: DataFrame, users: DataFrame, as_of: datetime, n: int) -> DataFrame:
    """The ``n`` upcoming events with the most first adds for every user, without those they added."""
    added = activity.added_by(pair_firsts, as_of).select("user_id", "event_id")
    upcoming = first_copies.filter(F.col("start_time") > ts_lit(as_of)).select(F.col("id").alias("event_id"))
    top = (added.join(upcoming, "event_id", "left_semi").groupBy("event_id").agg(F.count(F.lit(1)).alias("adds"))
           .orderBy(F.desc("adds"), "event_id").limit(n).agg(F.collect_list("event_id").alias("ids")))
    pairs = users.crossJoin(F.broadcast(top)).select("user_id", F.explode("ids").alias("event_id"))  # one row of n ids
    return pairs.join(added, ["user_id", "event_id"], "left_anti")


def also_added_events(first_adds: DataFrame, catalog: DataFrame, as_of: datetime, n: int = 5, min_common: int = 2) -> DataFrame:
    """For each event, the ``n`` upcoming events that its adders added most, relative to how popular both are.

    Only pairs that a user added both of are met. ``score`` is the squared
    number of common adders over the product of both events' adders.
    """
    adds = first_adds.filter(F.col("user_id") != ANONYMOUS).select("user_id", "event_id")
    adders = adds.groupBy("event_id").agg(F.count(F.lit(1)).alias("adders"))
    upcoming = catalog_ops.upcoming_events(catalog, as_of).select(F.col("id").alias("event_id"))
    ahead = adds.join(upcoming, "event_id", "left_semi").withColumnRenamed("event_id", "also_id")
    common = (adds.join(ahead, "user_id").filter("event_id <> also_id").groupBy("event_id", "also_id")
              .agg(F.count(F.lit(1)).alias("common")).filter(F.col("common") >= min_common))
    score = F.col("common") * F.col("common") / (F.col("adders") * F.col("also_adders"))
    best = Window.partitionBy("event_id").orderBy(F.desc("score"), "also_id")
    return (common.join(adders, "event_id")
            .join(adders.withColumnsRenamed({"event_id": "also_id", "adders": "also_adders"}), "also_id")
            .withColumn("score", score).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("event_id", "rank", "also_id", "common", "score"))
