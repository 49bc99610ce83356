"""Operators over the selection log: adds, first adds, activity and popularity.

The log is the largest table. Every operator here aggregates it before it
meets the catalog, and relies on partial (map-side) aggregation so that a hot
key -- the signed-out ``anonymous`` visitor, or a very popular event -- never
lands in one task as raw rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timefmt import midnight, ts_lit
from eventlens.schemas import ANONYMOUS, SELECTION_SOURCES, SELECTION_TYPES

CALENDAR = "calendar"
LINK = "link"


def is_add() -> F.Column:
    return F.col("selection_type") == CALENDAR


def is_view() -> F.Column:
    return F.col("selection_type") == LINK


def distinct_selections(selections: DataFrame) -> DataFrame:
    """One row per selection id; redelivered copies are identical rows."""
    return selections.dropDuplicates(["id"])


def calendar_adds(selections: DataFrame) -> DataFrame:
    """Every calendar add, one row per id; repeated adds of one pair are kept."""
    return (distinct_selections(selections.filter(is_add()))
            .select("id", "user_id", "event_id", "date_selected", "selection_source"))


def pair_first_adds(selections: DataFrame) -> DataFrame:
    """The lowest-id add of each (user, event), whenever it was made.

    This does not depend on the run time, so a job that models several run
    times (the backtest) computes it once. Copies of one id are harmless to
    a minimum, so no de-duplication pass is needed; the minimum is combined
    map-side.
    """
    first = (selections.filter(is_add())
             .groupBy("user_id", "event_id")
             .agg(F.min(F.struct("id", "date_selected", "selection_source")).alias("f")))
    return first.select("user_id", "event_id", "f.id", "f.date_selected", "f.selection_source")


def added_by(pair_firsts: DataFrame, as_of: datetime) -> DataFrame:
    """First adds made by ``as_of``: the minimum is taken first and the time test applied
    after, so a later repeat of an add never stands in for an add made after the run time."""
    return pair_firsts.filter(F.col("date_selected") <= ts_lit(as_of))


def first_adds(selections: DataFrame, as_of: datetime) -> DataFrame:
    """The lowest-id add of each (user, event), kept only if made by ``as_of``."""
    return added_by(pair_first_adds(selections), as_of)


def user_activity(first: DataFrame) -> DataFrame:
    """Per user: number of first adds and the time of the latest one."""
    return first.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_adds"),
                                        F.max("date_selected").alias("last_add"))


def active_users(first: DataFrame, as_of: datetime, min_actions: int, recency_days: float) -> DataFrame:
    since = as_of - timedelta(days=recency_days)
    return (user_activity(first)
            .filter((F.col("n_adds") >= min_actions) & (F.col("last_add") >= ts_lit(since)))
            .select("user_id"))


def canonical_adds(selections: DataFrame, as_of: datetime, min_actions: int,
                   recency_days: float) -> DataFrame:
    """First adds of users active and recent enough to be modelled (old adds included)."""
    return canonical_from(pair_first_adds(selections), as_of, min_actions, recency_days)


def canonical_from(pair_firsts: DataFrame, as_of: datetime, min_actions: int, recency_days: float) -> DataFrame:
    """:func:`canonical_adds` from precomputed per-pair first adds."""
    first = added_by(pair_firsts, as_of)
    active = active_users(first, as_of, min_actions, recency_days)
    return first.join(active, "user_id", "left_semi").select("user_id", "event_id", "date_selected")


def add_counts(selections: DataFrame) -> DataFrame:
    """All-time add count per event: distinct add ids, repeats by one user included.

    Spark plans the distinct count as two aggregations, the first keyed by
    (event_id, id), so a hot event spreads over many tasks.
    """
    return (selections.filter(is_add()).groupBy("event_id")
            .agg(F.count_distinct("id").alias("adds")))


def popular_events(selections: DataFrame, catalog: DataFrame, as_of: datetime, n: int) -> DataFrame:
    """Top ``n`` events starting after today's midnight by all-time adds, then id.

    Only the ``n`` best rows ever reach one task (``TakeOrderedAndProject``).
    """
    today = midnight(as_of)
    upcoming = catalog.filter(F.col("start_time") > ts_lit(today)).select(
        F.col("id").alias("event_id"), "title", "start_time")
    ranked = (add_counts(selections).join(upcoming, "event_id")
              .orderBy(F.desc("adds"), F.asc("event_id")).limit(n))
    return ranked.select(
        "event_id", "title", "start_time", "adds",
        F.row_number().over(Window.orderBy(F.desc("adds"), F.asc("event_id"))).cast("int").alias("rank"))


def user_event_history(selections: DataFrame, catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Each user's added catalog events once, labelled previous or upcoming."""
    pairs = selections.filter(is_add()).select("user_id", "event_id").distinct()
    cat = catalog.select(F.col("id").alias("event_id"), "title", "start_time")
    at = ts_lit(as_of)
    return pairs.join(cat, "event_id").select(
        "user_id", "event_id", "title", "start_time",
        F.when(F.col("start_time") <= at, "previous").when(F.col("start_time") > at, "upcoming")
        .alias("status"))


def event_detail_lookup(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every event id of the log resolved against the catalog, with its view count."""
    per_event = selections.groupBy("event_id").agg(
        F.count_distinct(F.when(is_view(), F.col("id"))).alias("views"))
    cat = catalog.select(F.col("id").alias("event_id"), "title", "start_time", "location",
                         F.lit(True).alias("found"))
    return per_event.join(cat, "event_id", "left").select(
        "event_id", F.coalesce("found", F.lit(False)).alias("found"),
        "title", "start_time", "location", "views")


# Rule names of the selection log, in the order a quarantine reports the first failure.
SELECTION_RULES = ["bad_type", "bad_source", "no_time", "anonymous_add", "unknown_event", "late"]


def selection_rule_checks(known_event: F.Column | None = None) -> list[tuple[str, F.Column]]:
    """(rule name, violated?) pairs over a selection row."""
    checks = [
        ("bad_type", ~F.coalesce(F.col("selection_type").isin(SELECTION_TYPES), F.lit(False))),
        ("bad_source", ~F.coalesce(F.col("selection_source").isin(SELECTION_SOURCES), F.lit(False))),
        ("no_time", F.col("date_selected").isNull()),
        ("anonymous_add", is_add() & (F.col("user_id") == ANONYMOUS)),
    ]
    if known_event is not None:
        checks.append(("unknown_event", ~known_event))
        checks.append(("late", F.coalesce(
            F.col("received_at") > F.col("date_selected") + F.expr("INTERVAL 1 HOUR"), F.lit(False))))
    return checks


def validate_selections(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Selections breaking at least one rule, one row per id, with the sorted names of the broken rules as ``reasons``.

    Event ids are checked against the catalog's ids by a left join; the id
    list is a dimension table and is broadcast when small.
    """
    ids = catalog.select(F.col("id").alias("event_id"), F.lit(True).alias("_known"))
    rows = distinct_selections(selections).join(ids, "event_id", "left")
    checks = selection_rule_checks(F.coalesce(F.col("_known"), F.lit(False)))
    reasons = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]),
                                    lambda x: x.isNotNull()))
    return (rows.select(*selections.columns, reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def daily_engagement_counts(selections: DataFrame) -> DataFrame:
    """Views, adds, distinct users and anonymous views per day and channel."""
    rows = distinct_selections(selections).filter(F.col("date_selected").isNotNull())
    return (rows.groupBy(F.to_date("date_selected").alias("day"), "selection_source")
            .agg(F.count_if(is_view()).alias("views"),
                 F.count_if(is_add()).alias("adds"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_if(is_view() & (F.col("user_id") == ANONYMOUS)).alias("anonymous_views")))


def signed_in_user() -> F.Column:
    return F.when(F.col("user_id") != ANONYMOUS, F.col("user_id"))


# Size of the distinct-count sketches: 2^12 registers, about 1.6% standard error
# once a sketch leaves its exact small-count (coupon list) mode.
SKETCH_LG_K = 12


def distinct_users_sketch(lg_k: int = SKETCH_LG_K) -> F.Column:
    """A mergeable HyperLogLog sketch (Apache DataSketches) of signed-in user ids.

    Small groups are kept as exact coupon lists, so counts up to a few
    hundred are (near) exact; a large group costs at most 2^lg_k bytes,
    whatever its size, and only sketches shuffle.
    """
    return F.hll_sketch_agg(signed_in_user(), lg_k)


def approx_event_reach(selections: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct signed-in users per event (redelivered copies change nothing)."""
    return selections.groupBy("event_id").agg(
        F.hll_sketch_estimate(distinct_users_sketch(lg_k)).alias("reach"))


def approx_daily_active_users(selections: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct signed-in users per calendar day of the selection time."""
    return (selections.filter(F.col("date_selected").isNotNull())
            .groupBy(F.to_date("date_selected").alias("day"))
            .agg(F.hll_sketch_estimate(distinct_users_sketch(lg_k)).alias("active_users")))


def visits_by_entry_channel(selections: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Per day and entry channel: visits, users, visits with an add, and selections.

    A visit is a run of a signed-in user's selections with no pause longer
    than ``pause_minutes``; it belongs to the day and the channel of its first
    selection, and may cross midnight.
    """
    rows = (distinct_selections(selections.filter(F.col("date_selected").isNotNull() & (F.col("user_id") != ANONYMOUS)))
            .select("id", "user_id", "date_selected", "selection_source", is_add().alias("_add")))
    in_order = Window.partitionBy("user_id").orderBy("date_selected", "id")
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    begins = F.coalesce(F.col("date_selected") > F.lag("date_selected").over(in_order) + pause, F.lit(True))
    visits = (rows.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(in_order))
              .groupBy("user_id", "_visit").agg(
                  F.min(F.struct("date_selected", "id", "selection_source")).alias("_first"),
                  F.bool_or(F.coalesce("_add", F.lit(False))).alias("_adds"), F.count(F.lit(1)).alias("_n")))
    return visits.groupBy(F.to_date("_first.date_selected").alias("day"), F.col("_first.selection_source")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users"),
        F.count_if("_adds").alias("adding_visits"), F.sum("_n").alias("selections"))


def adds_of_merged_events(merged: DataFrame, moved: DataFrame, selections: DataFrame) -> DataFrame:
    """Adds and signed-in adders of each merged event, whichever copy they chose.

    ``moved`` maps the ids of copies to the kept one. The log is counted per
    event and user first, so a user who added two copies is one adder and no
    hot event meets ``moved`` row by row.
    """
    pairs = distinct_selections(selections.filter(is_add())).groupBy("event_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    kept = (pairs.join(moved, "event_id", "left")
            .groupBy(F.coalesce("kept_id", "event_id").alias("id"), "user_id").agg(F.sum("n").alias("n")))
    counts = kept.groupBy("id").agg(F.sum("n").alias("adds"), F.count_if(F.col("user_id") != ANONYMOUS).alias("adders"))
    none = F.lit(0).cast("bigint")
    return merged.join(counts, "id", "left").select(
        "id", "copies", "source_id", "title", "start_time", "end_time", "location", "date_added",
        F.coalesce("adds", none).alias("adds"), F.coalesce("adders", none).alias("adders"))
