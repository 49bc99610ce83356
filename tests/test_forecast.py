"""The forecast of adds is close on events whose outcome is known, and knows nothing of the future."""

import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators import forecast
from eventlens.plans import jobs
from eventlens.plans.settings import DEFAULT

ACTUAL = """
WITH firsts AS (
    SELECT event_id, user_id, min(date_selected) AS added FROM '{0}/selections.parquet'
    WHERE selection_type = 'calendar' AND user_id <> 'anonymous' AND date_selected IS NOT NULL GROUP BY ALL
)
SELECT id, count(added) FILTER (added <= TIMESTAMP '{1}'), count(added) FILTER (added < start_time)
FROM '{0}/catalog_events.parquet' LEFT JOIN firsts ON event_id = id
WHERE start_time > TIMESTAMP '{1}' AND start_time <= TIMESTAMP '{1}' + INTERVAL 14 DAY AND date_added <= TIMESTAMP '{1}'
GROUP BY id
"""


@pytest.mark.parametrize("as_of", [datetime(2025, 12, 15), datetime(2026, 3, 1), datetime(2026, 5, 3)])
def test_forecast_halves_the_error_of_counting_so_far(spark, data_root, as_of):
    folder = os.path.join(data_root, "sf0.1")
    got = {r.event_id: r for r in jobs.forecast_event_adds(spark, folder, DEFAULT.with_(as_of=as_of)).collect()}
    actual = duckdb.sql(ACTUAL.format(folder, as_of)).fetchall()
    assert {k: r.adders_so_far for k, r in got.items()} == {k: so_far for k, so_far, _ in actual} and len(actual) >= 50
    assert all(r.expected_adders >= r.adders_so_far for r in got.values())
    missed = sum(abs(got[k].expected_adders - final) for k, _, final in actual)
    assert missed <= 0.5 * sum(final - so_far for _, so_far, final in actual)


def _forecast(catalog, selections, as_of):
    arrivals = forecast.arrivals_by_day(selections, catalog, as_of)
    return sorted(map(tuple, forecast.forecast_event_adds(catalog, arrivals, as_of).collect()))


def test_later_undated_and_repeated_selections_change_nothing(spark, sf001):
    t = jobs.Tables(spark, sf001)
    known = t.selections.filter(F.col("date_selected") <= DEFAULT.as_of)
    want = _forecast(t.catalog, known, DEFAULT.as_of)
    assert want and want == _forecast(t.catalog, t.selections.unionByName(known), DEFAULT.as_of)


def test_without_past_events_the_count_so_far_is_expected(spark):
    event = dict.fromkeys(schemas.CATALOG_COLUMNS) | dict(id=1, start_time=datetime(2026, 3, 3), date_added=datetime(2026, 2, 1))
    catalog = spark.createDataFrame([tuple(event.values())], schemas.CATALOG)
    at = datetime(2026, 2, 20)
    log = spark.createDataFrame([(1, "u", 1, at, "calendar", "site", at)], schemas.SELECTIONS)
    assert _forecast(catalog, log, DEFAULT.as_of) == [(1, datetime(2026, 3, 3), 1, 1.0)]
    assert _forecast(catalog, log.limit(0), DEFAULT.as_of) == [(1, datetime(2026, 3, 3), 0, 0.0)]
    assert _forecast(catalog.limit(0), log, DEFAULT.as_of) == []
