"""The recommender against hand-worked cases and NumPy."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators import recommend
from eventlens.operators.keys import rank_by_hash

AS_OF = datetime(2026, 3, 1)


def _tables(spark, adds: dict[str, list[int]], events: list[int]):
    rows, i = [], 0
    for u, evs in adds.items():
        for e in evs:
            i += 1
            t = AS_OF - timedelta(days=1, minutes=i)
            rows.append((i, u, e, t, "calendar", "site", t))
    sel = spark.createDataFrame(rows, schemas.SELECTIONS)
    cat_rows = [tuple([e] + [None] * 31 + ["scraped", f"k-{e}", AS_OF - timedelta(days=30)]) for e in events]
    cat = spark.createDataFrame(cat_rows, schemas.CATALOG)
    cat = cat.withColumn("start_time", cat["date_added"] + F.expr("INTERVAL 60 DAYS"))
    cat = cat.withColumn("title", cat["source_id"])
    return sel, cat


def test_worked_example(spark):
    sel, cat = _tables(spark, {"u1": [1, 2, 3], "u2": [1, 2], "u3": [1]}, [1, 2, 3])
    run = recommend.run_recommender(spark, sel, cat, AS_OF, min_actions=1, recency_days=5, k=1, threshold=0.1)
    got = sorted((r.user_id, r.event_id, round(r.score, 6)) for r in run.recommendations.collect())
    assert got == [("u2", 3, 0.198062), ("u3", 2, 0.198062)]


@pytest.mark.parametrize("n_users,n_events", [(40, 25), (15, 30)])
def test_matches_numpy_reconstruction(spark, n_users, n_events):
    rng = np.random.default_rng(7)
    a = (rng.random((n_users, n_events)) < 0.25).astype(float)
    a[a.sum(axis=1) == 0, 0] = 1.0
    a[0, a.sum(axis=0) == 0] = 1.0
    adds = {f"u{i:02d}": [j + 1 for j in range(a.shape[1]) if a[i, j]] for i in range(a.shape[0])}
    sel, cat = _tables(spark, adds, list(range(1, a.shape[1] + 1)))
    k = 3
    run = recommend.run_recommender(spark, sel, cat, AS_OF, min_actions=1, recency_days=5, k=k, threshold=0.5)
    u, s, vt = np.linalg.svd(a)
    rec = (u[:, :k] * s[:k]) @ vt[:k]
    assert run.model.sigma == pytest.approx(list(s[:k]), rel=1e-8)
    assert run.min_score == pytest.approx(rec.min(), abs=1e-9)
    assert run.max_score == pytest.approx(rec.max(), abs=1e-9)
    scaled = (rec - rec.min()) / (rec.max() - rec.min())
    want = {(f"u{i:02d}", j + 1): scaled[i, j] for i in range(a.shape[0]) for j in range(a.shape[1])
            if not a[i, j] and scaled[i, j] > 0.5}
    got = {(r.user_id, r.event_id): r.score for r in run.recommendations.collect()}
    assert set(got) == set(want)
    for key, v in got.items():
        assert v == pytest.approx(want[key], abs=1e-9)
        assert 0.5 < v <= 1.0


def test_skipped_below_two_users(spark):
    sel, cat = _tables(spark, {"u1": [1, 2, 3]}, [1, 2, 3])
    run = recommend.run_recommender(spark, sel, cat, AS_OF, min_actions=1, recency_days=5, k=5, threshold=0.1)
    assert run.model is None and run.recommendations.count() == 0


def test_assign_ab_treats_exactly_half_of_subscribed(spark):
    users = spark.createDataFrame([(f"u{i}",) for i in range(101)], "user_id string")
    # Made-up accounts: every third of the first 90 users unsubscribed, 90-94 without a flag, 95+ unknown.
    acc_rows = [(f"u{i}", f"u{i}@x.org", True, i % 3 != 0 if i < 90 else None, True, None, "user") for i in range(95)]
    accounts = spark.createDataFrame(acc_rows, schemas.ACCOUNTS)
    split = recommend.assign_ab(users, accounts, 42, "9.9.9")
    rows = {r.user_id: r.test_flag for r in split.collect()}
    subscribed = {f"u{i}" for i in range(90) if i % 3 != 0}
    assert len(rows) == 101
    assert sum(rows.values()) == len(subscribed) // 2
    assert all(not rows[u] for u in rows if u not in subscribed)
    again = {r.user_id: r.test_flag for r in recommend.assign_ab(users, accounts, 42, "9.9.9").collect()}
    assert again == rows


def test_rank_by_hash_is_a_permutation(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "k long")
    ranks = sorted(r["r"] for r in rank_by_hash(df, 3, ["k"], "r", buckets=16).collect())
    assert ranks == list(range(1, 501))


def test_wide_matrix_path_matches_numpy(spark, monkeypatch):
    # Force the distributed SVD path that wide matrices take.
    monkeypatch.setattr(recommend, "GRAMIAN_MAX_COLUMNS", 4)
    rng = np.random.default_rng(11)
    a = (rng.random((30, 22)) < 0.3).astype(float)
    a[a.sum(axis=1) == 0, 0] = 1.0
    a[0, a.sum(axis=0) == 0] = 1.0
    adds = {f"u{i:02d}": [j + 1 for j in range(a.shape[1]) if a[i, j]] for i in range(a.shape[0])}
    sel, cat = _tables(spark, adds, list(range(1, a.shape[1] + 1)))
    run = recommend.run_recommender(spark, sel, cat, AS_OF, min_actions=1, recency_days=5, k=3, threshold=0.5)
    u, s, vt = np.linalg.svd(a)
    rec = (u[:, :3] * s[:3]) @ vt[:3]
    assert run.model.sigma == pytest.approx(list(s[:3]), rel=1e-6)
    assert (run.min_score, run.max_score) == pytest.approx((rec.min(), rec.max()), abs=1e-7)


def test_two_by_two_reconstruction_and_scaling(spark):
    sel, cat = _tables(spark, {"u1": [1, 2], "u2": [1]}, [1, 2])
    run = recommend.run_recommender(spark, sel, cat, AS_OF, min_actions=1, recency_days=5, k=2, threshold=0.1)
    assert run.model.k == 1
    assert (run.min_score, run.max_score) == pytest.approx((0.447214, 1.170820), abs=1e-6)
    # The only unadded cell, (u2, 2), is the global minimum: scaled 0, so nothing is recommended.
    assert run.recommendations.count() == 0


def test_first_add_keeps_its_date_and_activity_needs_recency(spark):
    from eventlens.operators import activity

    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 20)
    sel = spark.createDataFrame([(1, "u1", 5, t1, "calendar", "site", t1), (2, "u1", 5, t2, "calendar", "site", t2)],
                                schemas.SELECTIONS)
    as_of = datetime(2024, 1, 21, 12, 0, 30)
    first = activity.first_adds(sel, as_of).collect()
    assert [(r.id, r.date_selected) for r in first] == [(1, t1)]
    assert activity.canonical_adds(sel, as_of, min_actions=1, recency_days=5).count() == 0


def test_split_of_seven_users_five_subscribed(spark):
    users = spark.createDataFrame([(f"u{i}",) for i in range(7)], "user_id string")
    # Made-up accounts: five of the seven modelled users subscribe.
    accounts = spark.createDataFrame([(f"u{i}", f"u{i}@x.org", True, i < 5, True, None, "user") for i in range(7)],
                                     schemas.ACCOUNTS)
    rows = {r.user_id: r.test_flag for r in recommend.assign_ab(users, accounts, 1, "1.0.0").collect()}
    treated = [u for u, f in rows.items() if f]
    assert len(treated) == 2 and all(int(u[1:]) < 5 for u in treated) and len(rows) == 7


def test_wide_matrices_fitted_at_the_same_time(spark, monkeypatch):
    monkeypatch.setattr(recommend, "GRAMIAN_MAX_COLUMNS", 10)
    recommend.checkpoint_dir(spark)
    rng = np.random.default_rng(11)
    matrices = [(rng.random((n + 20, n)) < 0.2).astype(float) for n in (60, 75, 90, 105)]

    def fit(a):
        cells = spark.createDataFrame([(f"u{i}", int(j)) for i, j in zip(*np.nonzero(a))], "user_id string, event_id long")
        return recommend.fit_svd(spark, cells, 4, a.shape).sigma
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(fit, matrices))
    for a, sigma in zip(matrices, found):
        assert sigma == pytest.approx(list(np.linalg.svd(a, compute_uv=False)[:4]), rel=1e-8)
