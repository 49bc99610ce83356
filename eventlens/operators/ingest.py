"""Catalog ingestion from crawled pages: links, keys, fields, typed records and the upsert.

Pages are parsed once in Python workers (``mapInPandas``, Arrow batches)
into plain strings; everything after that -- pairing labels with values,
normalising, typing, keying, choosing winners and merging into the catalog --
is built-in Spark expressions, joins and aggregates.

A page key (``source_id``) is derived from the event URL; the catalog holds
every copy of an event under its key. Keys seen recently are updated in
place (all rows with that key); other keys are inserted as new rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.html import fields_of_batches, links_of_batches
from eventlens.functions.text import clean_value, normalise_label, url_page_key
from eventlens.functions.timefmt import ts_lit
from eventlens.operators.catalog import recent_source_keys
from eventlens.operators.changes import with_new_ids
from eventlens.schemas import CATALOG, CATALOG_COLUMNS, CATALOG_CONTENT_FIELDS

LINK_SCHEMA = "page_id long, pos int, url string"
FIELD_SCHEMA = "page_id long, labels array<string>, values array<string>"

# Page labels (after normalisation) that differ from the catalog column they fill.
LABEL_RENAMES = {
    "cosponsors": "co_sponsor",
    "additional_sponsors": "additional_sponsor",
    "intranet_home_page": "intranet_homepage",
    "advertisement_day_1": "ad_day_one",
    "advertisement_day_2": "ad_day_two",
    "contact_email_address": "contact_email",
    "rsvp_email_or_url": "rsvp_email_url",
    "link_to_an_existing_website": "existing_website",
    "degrees_&_programs": "degrees_programs",
    "centers_&_initiatives": "centers_initiatives",
}
COLUMN_LABELS = {col: label for label, col in LABEL_RENAMES.items()}

PAGE_DATE = "M/d/yyyy"
PAGE_TIMESTAMP = "M/d/yyyy h:mm a"
# Fields whose text must parse, in the order in which a failure is named. The
# page's own URL is checked before them, a missing title after them.
CHECKED_FIELDS = ["ad_day_one", "ad_day_two", "rsvp_date", "start_time", "end_time"]


def listing_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("page_kind") == "listing")


def detail_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("page_kind") == "detail")


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Give the page parser at least one task per core.

    Large inputs already arrive in many splits (files and row groups) and are
    left alone; an input read as fewer splits than the cluster has cores is
    spread by a round-robin repartition, since parsing costs far more than
    moving the pages once.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def extract_listing_links(pages: DataFrame) -> DataFrame:
    """(page_id, pos, url) of every anchor in the link container of each listing page."""
    return spread_for_parsing(listing_pages(pages).select("page_id", "html")).mapInPandas(
        links_of_batches, LINK_SCHEMA)


def key_event_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """One URL per page key: the link of the latest listing (fetched_at, page_id, pos).

    URLs without a key (too few pieces, no '=' in the last one) are dropped.
    The winner is chosen by ``max_by``, combined map-side per key.
    """
    fetched = listing_pages(pages).select("page_id", "fetched_at")
    keyed = links.join(fetched, "page_id").withColumn("source_id", url_page_key("url")) \
        .filter(F.col("source_id").isNotNull())
    return keyed.groupBy("source_id").agg(
        F.max_by("url", F.struct("fetched_at", "page_id", "pos")).alias("url"),
        F.count(F.lit(1)).alias("n_links"))


def extract_event_fields(pages: DataFrame) -> DataFrame:
    """(page_id, label, value) of each detail page; the last pair of a repeated label wins.

    Labels and values pair by position, up to the shorter list. Labels are
    normalised and values cleaned with Spark expressions; an empty value is NULL.
    Pages are shuffled by id before their pairs become rows, so that whoever
    groups or joins the fields by page needs no further shuffle.
    """
    raw = spread_for_parsing(detail_pages(pages).select("page_id", "html")).mapInPandas(
        fields_of_batches, FIELD_SCHEMA).repartition("page_id")
    n = F.least(F.size("labels"), F.size("values"))
    pairs = raw.select("page_id", F.posexplode(F.arrays_zip(F.slice("labels", 1, n).alias("label"),
                                                             F.slice("values", 1, n).alias("value")))
                       .alias("pos", "pair"))
    cleaned = pairs.select("page_id", "pos", normalise_label(F.col("pair.label")).alias("label"),
                           clean_value(F.col("pair.value")).alias("value"))
    return cleaned.groupBy("page_id", "label").agg(F.max_by("value", "pos").alias("value"))


def _typed(field: Column, name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(field == F.lit("Yes"), F.lit(False))
    if isinstance(dtype, T.DateType):
        return F.try_to_date(field, PAGE_DATE)
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(field, F.lit(PAGE_TIMESTAMP)).cast("timestamp_ntz")
    return field


def type_event_records(fields: DataFrame, pages: DataFrame) -> DataFrame:
    """One typed, catalog-shaped record per detail page, with a reject reason or NULL.

    A page's fields become one row with a column per catalog content column,
    taken from the field with its label (labels are unique per page after
    extraction). Failed fields are NULL; the reason names the first failure.
    """
    labelled = lambda label: F.max(F.when(F.col("label") == label, F.col("value")))
    texts = fields.groupBy("page_id").agg(*[labelled(COLUMN_LABELS.get(name, name)).alias(f"_{name}")
                                            for name, _ in CATALOG_CONTENT_FIELDS])
    details = detail_pages(pages).select("page_id", "url", "fetched_at") \
        .withColumn("source_id", url_page_key("url"))
    rows = details.join(texts, "page_id", "left")
    raw = {name: F.col(f"_{name}") for name, _ in CATALOG_CONTENT_FIELDS}
    typed = {name: _typed(raw[name], name, dtype) for name, dtype in CATALOG_CONTENT_FIELDS}
    failures = [("bad_url", F.col("source_id").isNull())]
    failures += [(name, raw[name].isNotNull() & typed[name].isNull()) for name in CHECKED_FIELDS]
    failures.append(("title", raw["title"].isNull()))
    reason = F.lit(None).cast("string")
    for name, bad in reversed(failures):
        reason = F.when(bad, F.lit(name)).otherwise(reason)
    return rows.select("page_id", "source_id", "url", "fetched_at",
                       *[typed[name].alias(name) for name, _ in CATALOG_CONTENT_FIELDS],
                       reason.alias("reject_reason"))


def page_winners(records: DataFrame) -> DataFrame:
    """Accepted records, one per page key: the latest fetch (then greatest page id)."""
    accepted = records.filter(F.col("reject_reason").isNull())
    content = [n for n, _ in CATALOG_CONTENT_FIELDS]
    best = accepted.groupBy("source_id").agg(
        F.max_by(F.struct("page_id", *content), F.struct("fetched_at", "page_id")).alias("w"))
    return best.select("source_id", "w.*")


def upsert_scraped_events(catalog: DataFrame, records: DataFrame, as_of: datetime, first_id: int, low_page: int,
                          lookback_hours: float | None = 24, resumed: bool = False) -> DataFrame:
    """The catalog after merging page records, with each row's action.

    Keys among the catalog's recent keys overwrite all 31 content columns of
    every row with that key (NULLs included), keeping id, source, source_id
    and date_added ('updated'); other keys become one new row each, tagged
    as scraped and added at ``as_of`` ('inserted'); untouched rows are
    'kept'. The join is many catalog rows to one winner per key. New ids begin
    at ``first_id`` for page ``low_page`` (see ``with_new_ids``).

    ``resumed`` also updates the keys that were inserted at ``as_of`` already,
    so that two ingests of one run time do not both insert an event.
    """
    content = [n for n, _ in CATALOG_CONTENT_FIELDS]
    winners = page_winners(records)
    recent = recent_source_keys(catalog, as_of, lookback_hours)
    if resumed:
        again = (F.col("date_added") == ts_lit(as_of)) & (F.col("source") == "scraped")
        recent = recent.unionByName(catalog.filter(again).select("source_id"))
    updates = winners.join(recent, "source_id", "left_semi")
    inserts = winners.join(recent, "source_id", "left_anti")

    upd = updates.select("source_id", *[F.col(c).alias(f"_new_{c}") for c in content],
                         F.lit(True).alias("_updated"))
    merged = catalog.join(upd, "source_id", "left").select(
        *[(F.when(F.col("_updated"), F.col(f"_new_{c}")).otherwise(F.col(c)) if c in content else F.col(c))
          .alias(c) for c in CATALOG_COLUMNS],
        F.when(F.col("_updated"), "updated").otherwise("kept").alias("action"))

    new_rows = with_new_ids(inserts, first_id, "page_id", low_page).select(
        *[F.col(c) for c in ["id"] + content],
        F.lit("scraped").alias("source"), "source_id", ts_lit(as_of).alias("date_added"),
        F.lit("inserted").alias("action"))
    new_rows = new_rows.select(*[F.col(c).cast(CATALOG[c].dataType).alias(c) for c in CATALOG_COLUMNS], "action")
    return merged.unionByName(new_rows)


def linked_detail_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Detail pages whose URL is linked, exactly, from some listing page."""
    return pages.join(links.select("url").distinct(), "url", "left_semi")


def ingest_counts(upserted: DataFrame, records: DataFrame) -> DataFrame:
    """Inserted rows, updated rows and keys, and rejected detail pages of an ingest.

    Both inputs are stacked into one frame and counted by a single global
    aggregation.
    """
    stacked = upserted.select("action", "source_id").unionByName(
        records.select("reject_reason"), allowMissingColumns=True)
    updated = F.col("action") == "updated"
    return stacked.agg(
        F.count_if(F.col("action") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(updated).cast("bigint").alias("updated_rows"),
        F.count_distinct(F.when(updated, F.col("source_id"))).alias("updated_keys"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("bigint").alias("rejected"))


def ingest_log(catalog: DataFrame, records: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """What each day's ingest did when the days follow each other, as one row per day with pages.

    A day's run merges the pages fetched on that date, as of its midnight,
    into the catalog that the day before left. A key's rows never depend on
    another key's, so each key is followed through its own days: how many rows
    it has and when the latest of them starts decides whether the next page
    overwrites them or adds one. All keys are followed at once, in one plan,
    whatever the number of days.
    """
    dated = records.withColumn("run_date", F.to_date("fetched_at"))
    accepted = dated.filter(F.col("reject_reason").isNull())
    winners = accepted.groupBy("source_id", "run_date").agg(
        F.max_by("start_time", F.struct("fetched_at", "page_id")).alias("start"))
    runs = winners.groupBy("source_id").agg(F.array_sort(F.collect_list(F.struct("run_date", "start"))).alias("runs"))
    held = catalog.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"), F.max("start_time").alias("latest"))

    def merge(state, run):
        since = run["run_date"].cast("timestamp_ntz") - F.expr(f"interval {lookback_hours} hours")
        updates = F.coalesce(state["latest"] >= since, F.lit(False))
        step = F.struct(run["run_date"].alias("run_date"), F.when(updates, state["n"]).otherwise(0).alias("updated"),
                        F.when(updates, 0).otherwise(1).cast("bigint").alias("inserted"))
        return F.struct(F.when(updates, state["n"]).otherwise(state["n"] + 1).alias("n"),
                        F.when(updates, run["start"]).otherwise(F.greatest(state["latest"], run["start"])).alias("latest"),
                        F.concat(state["steps"], F.array(step)).alias("steps"))

    begin = F.struct(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("latest"),
                     F.expr("cast(array() as array<struct<run_date:date,updated:bigint,inserted:bigint>>)").alias("steps"))
    steps = runs.join(held, "source_id", "left").select(
        F.inline(F.aggregate("runs", begin, merge, lambda s: s["steps"])))
    merged = steps.groupBy("run_date").agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))

    reasons = dated.groupBy("run_date", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    pages = reasons.groupBy("run_date").agg(
        F.sum("n").alias("pages"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("reject_reason").isNotNull(),
                                                              F.struct("reject_reason", "n"))))).alias("rejected"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return pages.join(merged, "run_date", "left").select("run_date", "pages", zero("inserted"), zero("updated"), "rejected")


def moved_events(before: DataFrame, after: DataFrame, as_of: datetime) -> DataFrame:
    """Events whose time or place differs between two versions of the catalog, with the old and new values.

    Two nulls are equal; places are compared without case and outer white
    space. Events that neither started nor start after ``as_of`` are left out.
    """
    fields = ["start_time", "end_time", "location"]
    old, new = ({c: f"{age}_{c.removesuffix('_time')}" for c in fields} for age in ("old", "new"))
    space = " \t\n\r\f\v"
    plain = lambda c: F.lower(F.trim(F.col(c), F.lit(space))) if c.endswith("location") else F.col(c)
    both = (before.select("id", *fields).withColumnsRenamed(old)
            .join(after.select("id", *fields).withColumnsRenamed(new), "id"))
    changed = F.filter(F.array(*[F.when(~plain(old[c]).eqNullSafe(plain(new[c])), F.lit(c)) for c in fields]),
                       lambda c: c.isNotNull())
    ahead = (F.col("old_start") > ts_lit(as_of)) | (F.col("new_start") > ts_lit(as_of))
    return (both.filter(ahead).select(F.col("id").alias("event_id"), changed.alias("changed"),
                                      *[x[c] for c in fields for x in (old, new)])
            .filter(F.size("changed") > 0))


def change_notices(moved: DataFrame, selections: DataFrame, accounts: DataFrame, as_of: datetime) -> DataFrame:
    """One notice per moved event and account that had added it to its calendar by ``as_of``."""
    added = selections.filter((F.col("selection_type") == "calendar") & (F.col("date_selected") <= ts_lit(as_of)))
    holders = (added.join(moved.select("event_id"), "event_id", "left_semi").select("user_id", "event_id").distinct()
               .join(accounts.select(F.col("id").alias("user_id"), "email"), "user_id"))
    return holders.join(moved, "event_id").select("user_id", "email", "event_id", *moved.columns[1:])
