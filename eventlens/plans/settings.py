"""Run settings of the scheduled jobs.

A job run is fixed by its clock (``as_of``) and its model and report
parameters. The defaults describe the standard runs over the academic year
2025-08 to 2026-07: the weekly recommender run of 2026-03-01, the production
report of model 1.1.0 (launched 2025-11-23) and the January backtest.
Every time-dependent operator takes these values explicitly; nothing reads the
wall clock.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime


@dataclass(frozen=True)
class ModelSettings:
    min_actions: int = 5          # first adds a user needs to be modelled
    recency_days: float = 5.0     # the latest first add must be this recent
    k: int = 5                    # rank of the truncated SVD
    threshold: float = 0.3        # scaled score a recommendation must exceed


@dataclass(frozen=True)
class RunSettings:
    as_of: datetime = datetime(2026, 3, 1)
    model: ModelSettings = field(default_factory=ModelSettings)
    new_model_version: str = "3.0.0"      # version written by a recommender run
    report_model_version: str = "1.1.0"   # version evaluated and mailed
    ab_seed: int = 20260301
    max_recs: int = 3
    n_popular: int = 10
    report_min_date: date = date(2025, 11, 2)
    report_max_date: date = date(2026, 2, 1)
    recommendation_date: date = date(2025, 11, 23)
    backtest_start: date = date(2026, 1, 4)
    backtest_end: date = date(2026, 2, 1)
    compared_ranks: tuple[int, ...] = (2, 5, 10)               # settings a backtest compares
    compared_thresholds: tuple[float, ...] = (0.2, 0.3, 0.4)
    search_day: date = date(2026, 2, 28)
    brand: str = "Campus Events"
    base_url: str = "https://events.example.edu"

    def with_(self, **changes) -> "RunSettings":
        return replace(self, **changes)


DEFAULT = RunSettings()
