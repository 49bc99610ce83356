"""Tables that grow over runs keep their earlier rows; a repeated recommender run adds no pair twice."""

from datetime import datetime

import pytest

from eventlens import schemas
from eventlens.plans import jobs


def _data_folder(spark, source, folder):
    """A data folder of its own, so that no other test's runs are stored for it."""
    for name in ["selections", "catalog_events", "accounts", "recommendations", "ab_assignments"]:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_recommender_runs_are_added_to_the_earlier_ones(spark, sf001, scratch_dir):
    folder = _data_folder(spark, sf001, scratch_dir)
    before = spark.read.parquet(f"{folder}/recommendations.parquet")
    arms_before = spark.read.parquet(f"{folder}/ab_assignments.parquet")
    new = jobs.write_recommendation_run(spark, folder)
    arms = jobs.write_ab_assignments(spark, folder)
    assert new.count() > 0 and arms.count() > 0
    jobs.write_recommendation_run(spark, folder)
    jobs.write_ab_assignments(spark, folder)
    stored = jobs.stored_recommendations(spark, folder)
    assert stored.count() == before.count() + new.count()
    assert before.unionByName(new).exceptAll(stored.select(*before.columns)).isEmpty()
    stored = jobs.stored_ab_assignments(spark, folder)
    assert stored.count() == arms_before.count() + 2 * arms.count()  # arms are drawn anew on each call


def test_weekly_cycle_stopped_anywhere_stores_and_mails_once(spark, sf001, scratch_dir, monkeypatch):
    folder = _data_folder(spark, sf001, scratch_dir)
    once, left = jobs.compute_once, [0]

    def stopping(*args):
        if left[0] == 0:
            raise KeyboardInterrupt
        left[0] -= 1
        return once(*args)
    monkeypatch.setattr(jobs, "compute_once", stopping)
    for steps in range(4):
        left[0] = steps
        with pytest.raises(KeyboardInterrupt):
            jobs.weekly_recommendation_cycle(spark, folder)
    monkeypatch.setattr(jobs, "compute_once", once)
    rows = jobs.weekly_recommendation_cycle(spark, folder).collect()
    assert rows == jobs.weekly_recommendation_cycle(spark, folder).collect()

    assert len({r.user_id for r in rows}) == len(rows) > 1
    assert sum(r.test_flag for r in rows) == len(rows) // 2
    pairs = jobs.stored_recommendations(spark, folder).filter("model_version = '3.0.0'").select("user_id", "event_id").collect()
    assert len(pairs) == len(set(pairs)) == jobs.select_recommendations(spark, folder).count()
    arms = jobs.stored_ab_assignments(spark, folder).filter("model_version = '3.0.0'").select("user_id").collect()
    assert len(arms) == len(set(arms))
    popular = [r.event_id for r in jobs.popular_events(spark, folder).orderBy("rank").collect()]
    starts = {r.id: r.start_time for r in jobs.Tables(spark, folder).catalog.collect()}
    for r in rows:
        own = sorted((starts[p.event_id], p.event_id) for p in pairs if p.user_id == r.user_id)[:3]
        assert r.recommended == [e for _, e in own]
        assert r.popular == [e for e in popular if e not in r.recommended]
    now = jobs.current_tables(spark, folder).version.tables
    mailed = spark.read.parquet(next(path for name, path in now.items() if name.startswith("outbox of ")))
    assert sorted(r.user_id for r in mailed.collect()) == sorted(r.user_id for r in rows if r.test_flag)


def test_stream_jobs_go_on_where_they_ended(spark, scratch_dir):
    t = datetime(2026, 1, 5, 9)

    def deliver(*rows):
        (spark.createDataFrame([(i, "u1", 7, t, "link", source, t) for i, source in rows], schemas.SELECTIONS)
         .write.mode("append").parquet(f"{scratch_dir}/selections.parquet"))
    # Made-up selections: 2 and 4 come through a channel that does not exist, 1 is delivered twice.
    deliver((1, "site"), (2, "Site"))
    assert [r.id for r in jobs.ingest_selection_stream(spark, scratch_dir).collect()] == [1]
    deliver((1, "site"), (3, "site"), (4, "site;"))
    assert sorted(r.id for r in jobs.ingest_selection_stream(spark, scratch_dir).collect()) == [1, 3]
    bad = jobs.quarantined_selections(spark, scratch_dir).collect()
    assert sorted((r.id, r.reason) for r in bad) == [(2, "bad_source"), (4, "bad_source")]
    assert [(r.event_id, r.views) for r in jobs.stream_event_popularity(spark, scratch_dir).collect()] == [(7, 4)]


def test_exports_count_what_they_write(spark, sf001, scratch_dir):
    for name in ("catalog_events", "selections", "accounts"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.limit(0) if name == "accounts" else rows).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = {r.name: r.rows for r in jobs.export_tables_csv(spark, scratch_dir).collect()}
    t = jobs.Tables(spark, sf001)
    assert got == {"catalog": t.catalog.count(), "selections": t.selections.select("id").distinct().count(), "accounts": 0}
