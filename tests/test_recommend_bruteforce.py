"""The recommender and the backtest against a brute-force NumPy model of the same rules.

The matrix, the candidates and the thresholded picks are rebuilt here with
DuckDB (over the raw tables) and a dense NumPy SVD, independently of Spark.
"""

from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from eventlens.plans import jobs
from eventlens.plans.settings import DEFAULT

MARGIN = 1e-6


def _brute(tables_dir: str, as_of: datetime, min_actions=5, recency_days=5, k=5, threshold=0.3):
    """(users modelled, {(user, event): scaled score} above threshold, near-threshold pairs)."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW selections AS SELECT * FROM read_parquet('{tables_dir}/selections.parquet')")
    con.execute(f"CREATE VIEW catalog_events AS SELECT * FROM read_parquet('{tables_dir}/catalog_events.parquet')")
    ts = as_of.isoformat(sep=" ")
    since = (as_of - timedelta(days=recency_days)).isoformat(sep=" ")
    cells = con.sql(f"""
        WITH f AS (SELECT user_id, event_id, date_selected FROM (
                     SELECT *, row_number() OVER (PARTITION BY user_id, event_id ORDER BY id) rn
                     FROM selections WHERE selection_type = 'calendar') WHERE rn = 1
                   AND date_selected <= TIMESTAMP '{ts}'),
             a AS (SELECT user_id FROM f GROUP BY user_id
                   HAVING count(*) >= {min_actions} AND max(date_selected) >= TIMESTAMP '{since}')
        SELECT DISTINCT user_id, event_id FROM f WHERE user_id IN (SELECT user_id FROM a)""").fetchall()
    users = sorted({u for u, _ in cells})
    events = sorted({e for _, e in cells})
    if len(users) < 2 or len(events) < 2:
        return set(users), {}, set()
    ui = {u: i for i, u in enumerate(users)}
    ei = {e: j for j, e in enumerate(events)}
    a = np.zeros((len(users), len(events)))
    for u, e in cells:
        a[ui[u], ei[e]] = 1.0
    kk = min(k, min(a.shape) - 1)
    u_, s, vt = np.linalg.svd(a, full_matrices=False)
    _brute.sigma = list(s[:kk])
    _brute.extremes = None
    rec = (u_[:, :kk] * s[:kk]) @ vt[:kk]
    _brute.extremes = (rec.min(), rec.max())
    scaled = (rec - rec.min()) / (rec.max() - rec.min())
    group = ", ".join(f'"{c}"' for c in con.sql("SELECT * FROM catalog_events LIMIT 0").columns
                      if c not in ("id", "date_added"))
    upcoming = {r[0] for r in con.sql(f"""
        SELECT min(id) FROM catalog_events GROUP BY {group}
        HAVING any_value(start_time) > TIMESTAMP '{ts}'""").fetchall()}
    picks, near = {}, set()
    for e in events:
        if e not in upcoming:
            continue
        for u in users:
            if a[ui[u], ei[e]]:
                continue
            v = scaled[ui[u], ei[e]]
            if abs(v - threshold) <= MARGIN:
                near.add((u, e))
            elif v > threshold:
                picks[(u, e)] = v
    return set(users), picks, near


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_select_recommendations_matches_bruteforce(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    _, want, near = _brute(tables_dir, DEFAULT.as_of)
    got = {(r.user_id, r.event_id): r.score for r in jobs.select_recommendations(spark, tables_dir).collect()}
    assert set(got) - near == set(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(v, abs=1e-9)


def test_backtest_union_matches_bruteforce(spark, sf001):
    cutoffs = [datetime(2026, 1, 11), datetime(2026, 1, 18), datetime(2026, 1, 25), datetime(2026, 2, 1)]
    users, recs, near = set(), {}, set()
    for c in cutoffs:
        u, p, n = _brute(sf001, c)
        users |= u
        near |= n
        for (uid, e) in p:
            recs.setdefault(uid, set()).add(e)
    got = {r.user_id: set(r.recommended) for r in jobs.union_recommendations(spark, sf001).collect()}
    assert set(got) == users
    for uid in users:
        diff = got[uid] ^ recs.get(uid, set())
        assert all((uid, e) in near for e in diff), (uid, diff)


def test_singular_values_and_extremes_match_numpy(spark, sf001):
    _brute(sf001, DEFAULT.as_of)
    sigma = [r.sigma for r in jobs.svd_scores(spark, sf001).orderBy("i").collect()]
    assert sigma == pytest.approx(_brute.sigma, rel=1e-6)
    r = jobs.rescale_scores(spark, sf001).first()
    assert (r.min_score, r.max_score) == pytest.approx(_brute.extremes, rel=1e-6, abs=1e-9)
    assert r.range_ok


def test_generate_recommendations_stores_run_and_split(spark, sf001):
    from pyspark.sql import functions as F

    got = {(r.user_id, r.event_id) for r in jobs.generate_recommendations(spark, sf001).collect()}
    stored = jobs.stored_recommendations(spark, sf001).filter(F.col("model_version") == "3.0.0")
    rows = stored.select("user_id", "event_id", "date_added").collect()
    assert {(r.user_id, r.event_id) for r in rows} >= got
    assert {r.date_added for r in rows} == {DEFAULT.as_of}
    split = jobs.stored_ab_assignments(spark, sf001).filter(F.col("model_version") == "3.0.0")
    assert split.select("user_id").distinct().count() == split.filter(F.col("date_added") == DEFAULT.as_of) \
        .select("user_id").distinct().count() > 0
