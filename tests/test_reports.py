"""The JSON reports are written as one document per run, null fields kept."""

import glob
import json
import os

from eventlens.plans import jobs
from eventlens.session import local_path, warehouse_dir


def _documents(spark, pattern):
    root = local_path(warehouse_dir(spark))
    return [json.loads(line) for path in glob.glob(os.path.join(root, pattern), recursive=True)
            for line in open(path) if line.strip()]


def test_production_report_document(spark, sf001):
    row = jobs.production_report(spark, sf001).first()
    docs = [d for d in _documents(spark, "runs/reports/production/*/1.1.0-20260201.json")]
    assert docs and all(d["report_name"] == "1.1.0-20260201" for d in docs)
    doc = docs[-1]
    assert set(doc) == {"report_name", "model_version", "metrics", "selection_sources", "recs_subscribed_pct",
                        "recs_selected_pct"}
    assert [(m["metric"], m["recs"]) for m in doc["metrics"]] == [
        ("sum", True), ("sum", False), ("mean", True), ("mean", False), ("median", True), ("median", False)]
    assert all({"metric", "recs", "before", "after"} == set(m) for m in doc["metrics"])
    assert doc["selection_sources"] == row.selection_sources


def test_backtest_report_document(spark, sf001):
    summary = {r.cutoff: (r.n_users, r.n_pairs) for r in jobs.backtest_recommendations(spark, sf001).collect()}
    docs = _documents(spark, "runs/reports/backtest/*/*.json")
    assert docs
    doc = docs[-1]
    assert [(c["n_users"], c["n_pairs"]) for c in doc["cutoffs"]] == [summary[k] for k in sorted(summary)]
    totals = jobs.backtest_totals(spark, sf001).first()
    assert doc["total"] == totals.total and doc["users"] == totals.users
    assert doc["missed"] == {"count": totals.missed, "pct": totals.pct_missed}
    assert doc["settings"] == {"start_date": "2026-01-04", "end_date": "2026-02-01", "min_user_actions": 5,
                               "max_recent_action_days": 5, "vector_size": 5, "threshold": 0.3}
    users = _documents(spark, "runs/reports/backtest/*/users/part-*.json")
    assert len(users) >= totals.users
