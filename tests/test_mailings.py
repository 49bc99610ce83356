"""Mailings: escaping, empty digests and the popular gate, on made-up catalog rows."""

from datetime import datetime

from eventlens import schemas
from eventlens.operators import catalog

AS_OF = datetime(2026, 3, 1)


def _catalog(spark, rows):
    full = []
    for id_, title, start, end, loc, added in rows:
        r = {c: None for c in schemas.CATALOG_COLUMNS}
        r.update(id=id_, title=title, start_time=start, end_time=end, location=loc, source="user",
                 source_id="u1", date_added=added)
        full.append(tuple(r[c] for c in schemas.CATALOG_COLUMNS))
    return spark.createDataFrame(full, schemas.CATALOG)


def test_digest_items_label_wraps_days(spark):
    cat = _catalog(spark, [(1, "A", datetime(2026, 3, 2, 13, 5), datetime(2026, 3, 3, 14, 5), "Room 1", AS_OF),
                           (2, "B", datetime(2026, 3, 2, 23, 0), datetime(2026, 3, 2, 1, 0), None, AS_OF)])
    got = {r.id: r.timing_location for r in catalog.digest_items(cat).collect()}
    assert got[1] == "01:05 PM - 02:05 PM (60 mins) at Room 1"
    assert got[2] == "11:00 PM - 01:00 AM (120 mins) at "


def test_listing_windows_are_half_open(spark):
    as_of = datetime(2024, 1, 21, 12, 0, 30)
    cat = _catalog(spark, [
        (1, "a", datetime(2024, 1, 21, 0, 0), datetime(2024, 1, 21, 12, 0, 0), "R", datetime(2024, 1, 20, 0, 0)),
        (2, "b", datetime(2024, 1, 26, 23, 59), datetime(2024, 1, 21, 11, 59, 59), "R", datetime(2024, 1, 19, 23, 59)),
        (3, "c", datetime(2024, 1, 27, 0, 0), None, "R", datetime(2024, 1, 21))])
    assert {r.id for r in catalog.week_ahead_events(cat, as_of).collect()} == {1, 2}
    assert {r.id for r in catalog.newly_added_events(cat, as_of).collect()} == {1, 3}
    assert {r.id for r in catalog.live_events(cat, as_of).collect()} == {1}
