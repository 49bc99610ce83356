"""Streaming jobs resume without loss or repeats; CSV exports read back equal; estimates stay close."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators import activity, exports
from eventlens.sources.sinks import read_csv, write_csv
from eventlens.streaming import logs


def _selection_rows(start_id, n, redeliver=()):
    t0 = datetime(2026, 1, 5, 9)
    rows = []
    for i in range(start_id, start_id + n):
        t = t0 + timedelta(hours=i % 50)
        kind = "calendar" if i % 3 == 0 else "link"
        user = "anonymous" if i % 7 == 0 and kind == "link" else f"u{i % 11}"
        rows.append((i, user, 100 + i % 5, t, kind, "site", t + timedelta(minutes=5)))
    rows += [r for r in rows if r[0] in redeliver]
    return rows


def test_landing_resumes_without_repeats(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    paths = logs.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"),
                             os.path.join(scratch_dir, "bad"))
    first = _selection_rows(1, 60, redeliver={3, 4})
    # A made-up invalid row: an add by a signed-out visitor.
    first.append((999, "anonymous", 101, datetime(2026, 1, 5, 10), "calendar", "site", datetime(2026, 1, 5, 10)))
    spark.createDataFrame(first, schemas.SELECTIONS).write.parquet(os.path.join(src, "part1"))
    logs.land_selections(logs.log_stream(spark, src + "/*", schemas.SELECTIONS), paths).awaitTermination()
    # The second delivery repeats ids already landed and adds new ones.
    second = _selection_rows(50, 30, redeliver={55})
    spark.createDataFrame(second, schemas.SELECTIONS).write.parquet(os.path.join(src, "part2"))
    logs.land_selections(logs.log_stream(spark, src + "/*", schemas.SELECTIONS), paths).awaitTermination()
    landed = spark.read.parquet(paths.output)
    assert landed.count() == landed.select("id").distinct().count() == 79
    bad = spark.read.parquet(paths.quarantine).collect()
    assert [(r.id, r.reason) for r in bad] == [(999, "anonymous_add")]


def test_landing_shuffles_a_batch_once(spark, scratch_dir, monkeypatch):
    src, plans, append = os.path.join(scratch_dir, "log"), [], logs.append_new_ids
    paths = logs.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    monkeypatch.setattr(logs, "append_new_ids", lambda batch, path: (
        plans.append(batch._jdf.queryExecution().executedPlan().toString()), append(batch, path)))
    rows = _selection_rows(1, 400, redeliver={3, 4})
    spark.createDataFrame(rows, schemas.SELECTIONS).write.parquet(os.path.join(src, "part1"))
    logs.land_selections(logs.log_stream(spark, src + "/*", schemas.SELECTIONS), paths).awaitTermination()
    assert spark.read.parquet(paths.output).count() == 400
    assert len(plans) == 1 and plans[0].count("Exchange hashpartitioning(day") == plans[0].count("Exchange ") == 1


def test_one_row_per_id_and_day_without_aggregating_rows(spark):
    # Made-up rows: exact copies, copies that differ, one id on two days, and missing ids and times.
    day, next_day = datetime(2026, 1, 5, 9), datetime(2026, 1, 6, 9)
    keys = [(1, day), (1, day), (2, day), (2, next_day), (None, day), (None, day), (3, None), (3, None), (4, None)]
    rows = [(i, f"u{k if i == 2 else 0}", 101, t, "link", "site", day) for k, (i, t) in enumerate(keys)]
    rows.append((1, "another", 102, day, "calendar", "site;", next_day))
    kept = logs.one_row_per_id(spark.createDataFrame(rows, schemas.SELECTIONS), "date_selected")
    assert kept.columns == [*schemas.SELECTIONS.names, "day"]
    got = kept.collect()
    assert {(r.id, r.date_selected) for r in got} == set(keys) and len(got) == len(set(keys))
    assert {tuple(r)[:-1] for r in got} <= set(rows)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Aggregate" not in plan


def test_running_counts_resume(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    counts = logs.StreamPaths(os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "cc"))
    adders = logs.StreamPaths(os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "ac"))
    rows = _selection_rows(1, 40, redeliver={3, 6}) + _selection_rows(41, 40)
    spark.createDataFrame(rows[:30], schemas.SELECTIONS).write.parquet(os.path.join(src, "p1"))
    for q in logs.event_popularity_stream(logs.log_stream(spark, src + "/*", schemas.SELECTIONS), counts, adders):
        q.awaitTermination()
    spark.createDataFrame(rows[30:], schemas.SELECTIONS).write.parquet(os.path.join(src, "p2"))
    for q in logs.event_popularity_stream(logs.log_stream(spark, src + "/*", schemas.SELECTIONS), counts, adders):
        q.awaitTermination()
    got = {r.event_id: (r.adds, r.views, r.adders) for r in logs.event_popularity(spark, counts.output,
                                                                                  adders.output).collect()}
    all_rows = spark.createDataFrame(rows, schemas.SELECTIONS).dropDuplicates(["id"])
    want = {r.event_id: (r.adds, r.views, r.adders) for r in all_rows.groupBy("event_id").agg(
        F.count_if(F.col("selection_type") == "calendar").alias("adds"),
        F.count_if(F.col("selection_type") == "link").alias("views"),
        F.count_distinct(F.when((F.col("selection_type") == "calendar") & (F.col("user_id") != "anonymous"),
                                F.col("user_id"))).alias("adders")).collect()}
    assert got == want


def test_csv_export_reads_back(spark, sf001, scratch_dir):
    cat = spark.read.schema(schemas.CATALOG).parquet(f"{sf001}/catalog_events.parquet")
    out = exports.catalog_export(cat)
    path = os.path.join(scratch_dir, "catalog")
    write_csv(out, path)
    back = read_csv(spark, path, out.schema)
    assert back.exceptAll(out).count() == 0 and out.exceptAll(back).count() == 0
    assert out.filter(F.col("title").contains('"')).count() == 0


def test_reach_estimates_close(spark, sf001):
    sel = spark.read.schema(schemas.SELECTIONS).parquet(f"{sf001}/selections.parquet")
    est = activity.approx_event_reach(sel)
    exact = sel.filter(F.col("user_id") != "anonymous").groupBy("event_id").agg(
        F.count_distinct("user_id").alias("exact"))
    rows = est.join(exact, "event_id", "left").fillna(0, ["exact"]).collect()
    close = [abs(r.reach - r.exact) <= max(1, 0.05 * r.exact) for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(abs(r.reach - r.exact) <= 1 for r in rows if r.exact <= 100)


def test_channel_counts_resume_and_count_late_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    paths = logs.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    rows = _selection_rows(1, 50, redeliver={2, 9})
    # A made-up late row: selected long before it arrived, after later hours were already counted.
    late = (500, "u1", 101, datetime(2026, 1, 5, 9, 30), "link", "site;", datetime(2026, 1, 9, 9))
    spark.createDataFrame(rows[:40], schemas.SELECTIONS).write.parquet(os.path.join(src, "p1"))
    logs.channel_counts_stream(logs.log_stream(spark, src + "/*", schemas.SELECTIONS), paths).awaitTermination()
    spark.createDataFrame(rows[40:] + [late], schemas.SELECTIONS).write.parquet(os.path.join(src, "p2"))
    logs.channel_counts_stream(logs.log_stream(spark, src + "/*", schemas.SELECTIONS), paths).awaitTermination()
    got = {(r.window_start, r.selection_source, r.selection_type): r.n
           for r in logs.channel_counts(spark, paths.output).collect()}
    all_rows = spark.createDataFrame(rows + [late], schemas.SELECTIONS).dropDuplicates(["id"])
    want = {(r.h, r.selection_source, r.selection_type): r.n for r in all_rows.groupBy(
        F.date_trunc("hour", "date_selected").cast("timestamp_ntz").alias("h"), "selection_source",
        "selection_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
    assert got[(datetime(2026, 1, 5, 9), "site;", "link")] == 1


def test_a_row_two_months_late_still_counts(spark, scratch_dir):
    # Made-up rows read in three runs; the last arrives long behind the newest arrival.
    src = os.path.join(scratch_dir, "late")
    at = [datetime(2026, 3, 1, 9), datetime(2026, 3, 2, 9), datetime(2026, 1, 2, 9)]
    paths = [logs.StreamPaths(f"{scratch_dir}/{n}", f"{scratch_dir}/{n}-ckpt") for n in ("counts", "adders", "hours")]
    for k, t in enumerate(at):
        row = (k, f"u{k}", 101, t, "calendar", "site", t)
        spark.createDataFrame([row], schemas.SELECTIONS).write.mode("append").parquet(src)
        stream = lambda: spark.readStream.schema(schemas.SELECTIONS).parquet(src)
        for q in (*logs.event_popularity_stream(stream(), *paths[:2]), logs.channel_counts_stream(stream(), paths[2])):
            q.awaitTermination()
    popular = logs.event_popularity(spark, paths[0].output, paths[1].output).collect()
    assert [(r.event_id, r.adds, r.views, r.adders) for r in popular] == [(101, 3, 0, 3)]
    assert sum(r.n for r in logs.channel_counts(spark, paths[2].output).collect()) == 3
