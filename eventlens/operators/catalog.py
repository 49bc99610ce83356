"""Operators over the event catalog: listings, copies, display formats.

The catalog is a dimension table; listings keep its rows whole and rank them
with bucketed windows (see :mod:`eventlens.operators.keys`), never with a
single-partition sort.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import null_to_empty
from eventlens.functions.timefmt import (DIGEST_CLOCK, ISO_SECONDS, LISTING_DAY, TILE_CLOCK, TILE_DAY,
                                         midnight, timing_label, ts_lit)
from eventlens.operators.keys import rank_by_time
from eventlens.schemas import CATALOG_COLUMNS

# Calendar payloads carry this zone as a label; times are never converted.
CALENDAR_TIME_ZONE = "America/New_York"


def live_events(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Events not over at the run time (floored to the minute), in listing order."""
    live = _live(catalog, as_of).select("id", "title", "start_time", "end_time")
    return rank_by_time(live, "start_time", "id", "pos")


def _live(catalog: DataFrame, as_of: datetime) -> DataFrame:
    return catalog.filter(F.col("end_time") >= ts_lit(as_of.replace(second=0, microsecond=0)))


def week_ahead_events(catalog: DataFrame, as_of: datetime, days: int = 6) -> DataFrame:
    """Events starting from today's midnight up to (not including) ``days`` days later."""
    today = midnight(as_of)
    rows = catalog.filter((F.col("start_time") >= ts_lit(today)) &
                          (F.col("start_time") < ts_lit(today + timedelta(days=days))))
    return rank_by_time(rows.select("id", "title", "start_time"), "start_time", "id", "pos")


def newly_added_events(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Events added since yesterday's midnight, whenever they start."""
    since = midnight(as_of) - timedelta(days=1)
    rows = catalog.filter(F.col("date_added") >= ts_lit(since)).select("id", "title", "start_time", "date_added")
    return rank_by_time(rows, "start_time", "id", "pos")


def dedupe_catalog_copies(catalog: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but ``id`` and ``date_added``.

    Grouping treats NULLs as equal and compares text exactly. The lowest id
    of a group is kept (with its own ``date_added``) and the group size counted.
    The minimum and count are combined map-side before the shuffle.
    """
    others = [c for c in catalog.columns if c not in ("id", "date_added")]
    g = catalog.groupBy(*others).agg(F.min(F.struct("id", "date_added")).alias("_keep"),
                                     F.count(F.lit(1)).alias("n_copies"))
    return g.select(F.col("_keep.id").alias("id"), *others,
                    F.col("_keep.date_added").alias("date_added"), "n_copies")


def _copy_groups(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog with a ``page`` key that scraped copies of one event share, and each key's first and last copy."""
    own = F.concat(F.lit("event "), F.col("id").cast("string"))
    page = F.when(F.col("source") == "scraped", F.concat(F.lit("page "), F.col("source_id")))
    keyed = catalog.withColumn("page", F.coalesce(page, own))
    added = F.struct("date_added", "id")    # nulls come first
    return keyed, keyed.groupBy("page").agg(F.min(added).alias("first"), F.max(added).alias("last"),
                                            F.count(F.lit(1)).alias("copies"))


def merge_event_copies(catalog: DataFrame) -> DataFrame:
    """The catalog with one row per page key of scraped events, and how many ``copies`` it stands for.

    The merged event keeps the ``id`` and ``date_added`` of the copy added
    first and takes everything else, nulls included, from the one added last,
    as if the ingest had updated it. Other events stay as they are.
    """
    _, groups = _copy_groups(catalog)
    newest = catalog.withColumnsRenamed({"id": "last_id", "date_added": "last_added"})
    return (groups.select(F.col("first.id").alias("id"), F.col("first.date_added").alias("date_added"),
                          F.col("last.id").alias("last_id"), "copies")
            .join(newest, "last_id").select(*catalog.columns, "copies"))


def moved_event_ids(catalog: DataFrame) -> DataFrame:
    """``(event_id, kept_id)`` of every event that :func:`merge_event_copies` merges, the kept one included."""
    keyed, groups = _copy_groups(catalog)
    return (keyed.select("page", F.col("id").alias("event_id")).join(groups.filter("copies > 1"), "page")
            .select("event_id", F.col("first.id").alias("kept_id")))


def upcoming_events(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Events starting after the run time, later copies of an event ignored."""
    return (dedupe_catalog_copies(catalog).filter(F.col("start_time") > ts_lit(as_of))
            .select("id", "start_time"))


def recent_source_keys(catalog: DataFrame, as_of: datetime, lookback_hours: float | None = 24) -> DataFrame:
    """Distinct page keys of events that started no earlier than the look-back.

    A key whose events all started earlier (or have no start) is not recent,
    so an ingest inserts it again. ``lookback_hours=None`` makes every key in
    the catalog recent, which turns the ingest into a plain idempotent upsert.
    """
    if lookback_hours is None:
        return catalog.select("source_id").distinct()
    since = as_of - timedelta(hours=lookback_hours)
    return catalog.filter(F.col("start_time") >= ts_lit(since)).select("source_id").distinct()


def submitted_events(catalog: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Each user's own submitted events and whether they are still upcoming."""
    owners = accounts.select(F.col("id").alias("source_id"))
    own = catalog.join(owners, "source_id", "left_semi")
    return own.select(F.col("source_id").alias("user_id"), F.col("id").alias("event_id"), "title",
                      "start_time",
                      F.coalesce(F.col("start_time") > ts_lit(as_of), F.lit(False)).alias("upcoming"))


def digest_items(catalog: DataFrame) -> DataFrame:
    """Digest line of each event: title, timing and place, description."""
    label = F.concat(timing_label("start_time", "end_time", DIGEST_CLOCK), F.lit(" at "),
                     null_to_empty("location"))
    return catalog.select("id", "title", label.alias("timing_location"),
                          null_to_empty("description").alias("description"))


def event_tiles(catalog: DataFrame) -> DataFrame:
    """Display tile of each event: timing and day labels, RSVP text and its kind."""
    addr = F.replace(F.col("rsvp_email_url"), F.lit(" "), F.lit(""))
    rsvp = (F.when(F.col("rsvp_required").eqNullSafe(True),
                   F.when(F.coalesce(F.col("rsvp_email_url"), F.lit("")) == "", F.lit("Yes")).otherwise(addr))
            .otherwise(F.lit("No")))
    kind = (F.when(F.col("rsvp").contains("@"), "email")
            .when(F.col("rsvp").contains("."), "url").otherwise("text"))
    return (catalog.select("id", "title", timing_label("start_time", "end_time", TILE_CLOCK).alias("timing"),
                           F.date_format("start_time", TILE_DAY).alias("day_label"), rsvp.alias("rsvp"))
            .withColumn("rsvp_kind", kind))


def calendar_payloads(catalog: DataFrame) -> DataFrame:
    """Calendar entry of each timed event: summary, place, text, zoned start and end."""
    return (catalog.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
            .select("id", F.col("title").alias("summary"), "location", "description",
                    F.date_format("start_time", ISO_SECONDS).alias("start_datetime"),
                    F.date_format("end_time", ISO_SECONDS).alias("end_datetime"),
                    F.lit(CALENDAR_TIME_ZONE).alias("time_zone")))


def calendar_payload_json(payloads: DataFrame) -> DataFrame:
    """The payload as the JSON document a calendar API takes."""
    return payloads.select("id", F.to_json(F.struct(
        "summary", "location", "description",
        F.struct(F.col("start_datetime").alias("dateTime"), F.col("time_zone").alias("timeZone")).alias("start"),
        F.struct(F.col("end_datetime").alias("dateTime"), F.col("time_zone").alias("timeZone")).alias("end"),
    ), {"ignoreNullFields": "false"}).alias("payload"))


def editable_events(catalog: DataFrame) -> DataFrame:
    """Edit-form prefill of each user-submitted event, NULL shown as ''."""
    def fmt(c, p):
        return null_to_empty(F.date_format(c, p))
    return catalog.filter(F.col("source") == "user").select(
        "id", F.col("source_id").alias("owner"), null_to_empty("title").alias("title"),
        fmt("start_time", "yyyy-MM-dd").alias("date"), fmt("start_time", "HH:mm").alias("start"),
        fmt("end_time", "HH:mm").alias("end"), null_to_empty("location").alias("location"),
        null_to_empty("description").alias("description"),
        fmt("rsvp_date", "yyyy-MM-dd").alias("rsvp_deadline"),
        null_to_empty("rsvp_email_url").alias("rsvp_email_url"),
        null_to_empty("ticketed_event_instructions").alias("ticketed_event_instructions"),
        null_to_empty("contact_name").alias("contact_name"),
        null_to_empty("contact_email").alias("contact_email"))


def events_by_day(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Live events grouped under their start date, ids in time order.

    Days carry their year, so equal labels of different years stay apart.
    """
    live = _live(catalog, as_of).filter(F.col("start_time").isNotNull())
    g = live.groupBy(F.to_date("start_time").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("start_time", "id"))).alias("_evs"))
    return g.select("day", F.date_format("day", LISTING_DAY).alias("day_label"),
                    F.transform("_evs", lambda e: e["id"]).alias("event_ids"),
                    F.size("_evs").cast("bigint").alias("n_events"))


def catalog_columns(df: DataFrame) -> DataFrame:
    return df.select(*CATALOG_COLUMNS)
