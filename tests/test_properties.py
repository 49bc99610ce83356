"""Properties of the recommender on random small add matrices, and plan checks.

The users, events and adds are generated for the tests.
"""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens import schemas
from eventlens.operators import recommend
from eventlens.plans import jobs

AS_OF = datetime(2026, 3, 1)


def _inputs(spark, adds, n_events, past_events):
    rows, i = [], 0
    for u, evs in enumerate(adds):
        for e in sorted(evs):
            i += 1
            t = AS_OF - timedelta(hours=i)
            rows.append((i, f"u{u}", e, t, "calendar", "site", t))
    sel = spark.createDataFrame(rows, schemas.SELECTIONS)
    cat_rows = []
    for e in range(n_events):
        start = AS_OF - timedelta(days=3) if e in past_events else AS_OF + timedelta(days=3 + e)
        r = {c: None for c in schemas.CATALOG_COLUMNS}
        r.update(id=e, title=f"event {e}", start_time=start, end_time=start + timedelta(hours=1),
                 source="scraped", source_id=f"k-{e}", date_added=AS_OF - timedelta(days=40))
        cat_rows.append(tuple(r[c] for c in schemas.CATALOG_COLUMNS))
    return sel, spark.createDataFrame(cat_rows, schemas.CATALOG)


matrices = st.integers(min_value=3, max_value=8).flatmap(
    lambda n_events: st.tuples(
        st.just(n_events),
        st.lists(st.sets(st.integers(0, n_events - 1), min_size=1, max_size=n_events), min_size=2, max_size=9),
        st.sets(st.integers(0, n_events - 1), max_size=2)))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(matrices)
def test_recommendations_are_future_unadded_and_scaled(spark, case):
    n_events, adds, past = case
    sel, cat = _inputs(spark, adds, n_events, past)
    run = recommend.run_recommender(spark, sel, cat, AS_OF, min_actions=1, recency_days=30, k=2, threshold=0.2)
    got = [(r.user_id, r.event_id, r.score) for r in run.recommendations.collect()]
    for u, e, score in got:
        assert e not in past
        assert e not in adds[int(u[1:])]
        assert 0.2 < score <= 1.0 + 1e-12
    again = recommend.run_recommender(spark, sel.repartition(3), cat.repartition(2), AS_OF, min_actions=1,
                                      recency_days=30, k=2, threshold=0.2)
    assert sorted((u, e) for u, e, _ in got) == sorted((r.user_id, r.event_id)
                                                       for r in again.recommendations.collect())


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["popular_events", "first_adds", "canonical_adds", "validate_selections",
                                  "daily_engagement_counts", "live_events", "events_by_day", "digest_items",
                                  "event_tiles", "adds_with_start", "weekly_user_adds", "ab_metrics",
                                  "todays_recommendations", "dedupe_catalog_copies", "approx_event_reach"])
def test_sql_shaped_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_log_scans_are_pruned_and_filtered(spark, sf001):
    plan = jobs.popular_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(selection_type), EqualTo(selection_type,calendar)" in plan
    assert "ReadSchema: struct<id:bigint,event_id:bigint,selection_type:string>" in plan


def test_global_rank_is_exact_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from eventlens.operators.keys import global_rank

    # A third of the rows share one leading value, the rest spread out; ids break ties.
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("t"),
        (F.col("id") * 7919 % 60000).alias("k")).repartition(11)
    # Keep the sort's eight range partitions apart, as on data too large to coalesce.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(df, [F.asc("t"), F.asc("k")], "pos")
        assert ranked.rdd.getNumPartitions() > 1
        want = df.withColumn("want", F.row_number().over(Window.orderBy("t", "k")))
        bad = ranked.join(want, ["t", "k"]).filter(F.col("pos") != F.col("want")).count()
        assert ranked.count() == 60000 and bad == 0
        assert ranked.select("pos").distinct().count() == 60000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
