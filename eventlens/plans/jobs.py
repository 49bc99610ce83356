"""Scheduled jobs: each reads the raw tables of one data folder and runs one
report or change with the standard run settings.

Every job has the signature ``job(spark, tables_dir, settings=DEFAULT)`` and
returns a DataFrame. Jobs that publish tables write below the session's
warehouse folder (see :mod:`eventlens.session`) and return what they wrote,
read back, so that the result is not computed twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from eventlens import schemas
from eventlens.functions.timefmt import date_lit, floor_second, ts_lit
from eventlens.operators import (activity, backtest, catalog, changes, digest, experiment, exports, forecast, ingest,
                                 recommend, search)
from eventlens.plans.settings import DEFAULT, RunSettings
from eventlens.session import checkpoint_dir, ensure_session_defaults, run_folder
from eventlens.sources.sinks import (add_run, append_table, materialise, read_if_stored, stored_dir, table_dir,
                                     write_csv, write_json_report)
from eventlens.sources.tables import Tables, table_path, table_profile, validate_schema
from eventlens.sources.versions import CurrentTables, change_tables, compute_once, reserve_event_ids
from eventlens.streaming import logs


def popular_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Top upcoming events by all-time adds (the personal digest's popular section)."""
    t = Tables(spark, tables_dir)
    return activity.popular_events(t.selections, t.catalog, settings.as_of, settings.n_popular)


def calendar_adds(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Every calendar add of the log, one row per add id."""
    return activity.calendar_adds(Tables(spark, tables_dir).selections)


def first_adds(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """First add of each user and event made by the run time."""
    return activity.first_adds(Tables(spark, tables_dir).selections, settings.as_of)


def user_activity(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Per-user first-add count and latest first add."""
    return activity.user_activity(activity.first_adds(Tables(spark, tables_dir).selections, settings.as_of))


def canonical_adds(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """First adds of the users the recommender models."""
    m = settings.model
    return activity.canonical_adds(Tables(spark, tables_dir).selections, settings.as_of,
                                   m.min_actions, m.recency_days)


def user_event_history(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Each user's added events, labelled previous or upcoming."""
    t = Tables(spark, tables_dir)
    return activity.user_event_history(t.selections, t.catalog, settings.as_of)


def event_detail_lookup(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Catalog record and view count of every event id in the log."""
    t = Tables(spark, tables_dir)
    return activity.event_detail_lookup(t.selections, t.catalog)


def validate_selections(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Selection ids that break a log rule, with the rules they break; the rows are quarantined."""
    t = Tables(spark, tables_dir)
    broken = materialise(spark, activity.validate_selections(t.selections, t.catalog), "validate_selections")
    append_table(broken, table_dir(spark, "quarantine/selections"))
    return broken.select("id", "reasons")


def daily_engagement_counts(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Views, adds and users per day and channel."""
    return activity.daily_engagement_counts(Tables(spark, tables_dir).selections)


def approx_event_reach(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Estimated distinct signed-in users per event."""
    return activity.approx_event_reach(Tables(spark, tables_dir).selections)


def approx_daily_active_users(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Estimated distinct signed-in users per day."""
    return activity.approx_daily_active_users(Tables(spark, tables_dir).selections)


def visits_by_entry_channel(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Visits per day and channel they began through, with those that led to an add."""
    return activity.visits_by_entry_channel(Tables(spark, tables_dir).selections)


def recommendation_run_outcomes(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """What users did with each stored recommendation run in the week after it."""
    t = Tables(spark, tables_dir)
    return experiment.recommendation_run_outcomes(t.recommendations, t.selections)


def forecast_event_adds(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Users who added each event of the next two weeks, and how many will have when it starts."""
    t = Tables(spark, tables_dir)
    arrivals = materialise(spark, forecast.arrivals_by_day(t.selections, t.catalog, settings.as_of),
                           "forecast_event_adds", "arrivals")
    return forecast.forecast_event_adds(t.catalog, arrivals, settings.as_of)


# ---- catalog listings and formats -------------------------------------------------------

def live_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Events not yet over, in listing order."""
    return catalog.live_events(Tables(spark, tables_dir).catalog, settings.as_of)


def week_ahead_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The daily digest's week: today through the next six days."""
    return catalog.week_ahead_events(Tables(spark, tables_dir).catalog, settings.as_of)


def newly_added_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Events added since yesterday's midnight."""
    return catalog.newly_added_events(Tables(spark, tables_dir).catalog, settings.as_of)


def dedupe_catalog_copies(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Catalog with re-inserted copies collapsed onto the lowest id."""
    return catalog.dedupe_catalog_copies(Tables(spark, tables_dir).catalog).select(
        "id", "source_id", "title", "date_added", "n_copies")


def upcoming_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Events the recommender may recommend: future, first copies only."""
    return catalog.upcoming_events(Tables(spark, tables_dir).catalog, settings.as_of)


def recent_source_keys(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Page keys an ingest updates rather than inserts."""
    return catalog.recent_source_keys(Tables(spark, tables_dir).catalog, settings.as_of)


def submitted_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Each user's own submitted events."""
    t = Tables(spark, tables_dir)
    return catalog.submitted_events(t.catalog, t.accounts, settings.as_of)


def digest_items(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Digest line of every catalog event."""
    return catalog.digest_items(Tables(spark, tables_dir).catalog)


def event_tiles(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Display tile of every catalog event."""
    return catalog.event_tiles(Tables(spark, tables_dir).catalog)


def calendar_payloads(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Calendar-entry payload of every timed event."""
    return catalog.calendar_payloads(Tables(spark, tables_dir).catalog)


def editable_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Edit-form prefill of every user-submitted event."""
    return catalog.editable_events(Tables(spark, tables_dir).catalog)


def events_by_day(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Live events grouped by start date."""
    return catalog.events_by_day(Tables(spark, tables_dir).catalog, settings.as_of)


# ---- search ---------------------------------------------------------------------------

def search_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The search day's searches answered against the live catalog."""
    t = Tables(spark, tables_dir)
    return search.search_events(t.search_log, t.catalog, settings.as_of, settings.search_day)


def event_feed(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Each searcher's feed for the search day, with their adds flagged."""
    t = Tables(spark, tables_dir)
    return search.event_feed(t.search_log, t.catalog, t.selections, settings.as_of, settings.search_day)


def search_hit_counts(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Result count of every logged search at the moment it was made."""
    t = Tables(spark, tables_dir)
    return search.search_hit_counts(t.search_log, t.catalog)


def search_outcomes(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """How often each term is searched, finds nothing, or leads the searcher to a found event."""
    t = Tables(spark, tables_dir)
    return search.search_outcomes(t.search_log, t.catalog, t.selections)


def suggest_for_failed_searches(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Events that share words with a search that found nothing."""
    t = Tables(spark, tables_dir)
    failed = search.search_hit_counts(t.search_log, t.catalog).filter("no_results")
    return search.suggest_for_failed_searches(t.search_log, t.catalog, failed)


# ---- recommender ------------------------------------------------------------------------

def _recommender(spark: SparkSession, tables_dir: str, settings: RunSettings, as_of=None):
    t = Tables(spark, tables_dir)
    m = settings.model
    return recommend.run_recommender(spark, t.selections, t.catalog, as_of or settings.as_of,
                                     m.min_actions, m.recency_days, m.k, m.threshold)


def _cells(spark: SparkSession, tables_dir: str, settings: RunSettings) -> DataFrame:
    m = settings.model
    canonical = activity.canonical_adds(Tables(spark, tables_dir).selections, settings.as_of,
                                        m.min_actions, m.recency_days)
    return recommend.interaction_cells(canonical)


def interaction_matrix(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Non-zero cells of the modelled add matrix, with its shape."""
    return recommend.interaction_matrix(_cells(spark, tables_dir, settings))


def svd_scores(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Leading singular values of the modelled add matrix."""
    checkpoint_dir(spark)
    cells = _cells(spark, tables_dir, settings).checkpoint(eager=True)
    model = recommend.fit_svd(spark, cells, settings.model.k)
    sigma = model.sigma if model else []
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(sigma)], "i int, sigma double")


def rescale_scores(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Global extremes of the reconstructed scores, used to scale them into [0, 1]."""
    run = _recommender(spark, tables_dir, settings)
    rows = []
    if run.model is not None and run.min_score is not None:
        rows = [(run.min_score, run.max_score, run.max_score - run.min_score >= recommend.MIN_SCORE_RANGE)]
    return spark.createDataFrame(rows, "min_score double, max_score double, range_ok boolean")


def candidate_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Upcoming events some modelled user added."""
    t = Tables(spark, tables_dir)
    m = settings.model
    return recommend.candidate_events(t.selections, t.catalog, settings.as_of, m.min_actions, m.recency_days)


def select_recommendations(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Unadded upcoming candidates scoring above the threshold, per modelled user."""
    run = _recommender(spark, tables_dir, settings)
    return materialise(spark, run.recommendations, "select_recommendations")


def generate_recommendations(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The weekly recommender run: model, pick, store the pairs and split recipients."""
    t = Tables(spark, tables_dir)
    run = _recommender(spark, tables_dir, settings)
    recs = materialise(spark, run.recommendations, "generate_recommendations")
    if run.model is not None:
        stamp = floor_second(settings.as_of)
        version = settings.new_model_version
        _store_recommendations(t, recommend.recommendation_rows(recs, stamp, version), settings)
        split = recommend.assign_ab(run.cells.select("user_id").distinct(), t.accounts, settings.ab_seed, version)
        _store_ab(t, recommend.ab_rows(split, stamp, version), settings, _run_id(settings))
    return recs


def weekly_recommendation_cycle(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The weekly run from the model to the mail: pairs and arms are stored, and the mailing is built from them.

    Each step stores its result once under the run's id. A run that stopped
    anywhere is simply repeated: it goes on with what it had stored, and
    neither stores nor mails anything twice. Rows are the subscribed modelled
    users; those of the treated arm get a message in the outbox.
    """
    t = Tables(spark, tables_dir)
    run_id, stamp, version = _run_id(settings), floor_second(settings.as_of), settings.new_model_version
    once = lambda step, compute: compute_once(spark, tables_dir, f"{step} of {run_id}", compute)

    def pick() -> DataFrame:
        run = _recommender(spark, tables_dir, settings)
        users = run.cells.select("user_id").distinct() if run.model else run.cells.select("user_id").limit(0)
        pairs = run.recommendations.groupBy("user_id").agg(F.collect_list("event_id").alias("events"))
        return users.join(pairs, "user_id", "left")
    picked = once("picks", pick)
    pairs = picked.select("user_id", F.explode("events").alias("event_id"))
    arms = once("arms", lambda: recommend.assign_ab(picked.select("user_id"), t.accounts, settings.ab_seed, version))
    if not picked.isEmpty():
        _store_recommendations(t, recommend.recommendation_rows(pairs, stamp, version), settings)
        _store_ab(t, recommend.ab_rows(arms, stamp, version), settings, run_id)

    of_run = lambda name, given: _stored(spark, tables_dir, name, given).filter(
        (F.col("run_id") == run_id) & (F.col("model_version") == version))
    stored_pairs, stored_arms = of_run("recommendations", t.recommendations), of_run("ab_assignments", t.ab_assignments)
    popular = digest.popular_id_list(
        activity.popular_events(t.selections, t.catalog, settings.as_of, settings.n_popular))
    subscribed = (stored_arms.join(t.accounts.filter("recommendation_subscribed").withColumnRenamed("id", "user_id"), "user_id")
                  .select("user_id", "email", "test_flag"))
    todays = digest.todays_recommendations(stored_pairs, t.catalog, settings.as_of, version, settings.max_recs)
    blend = digest.blend_popular(subscribed, todays, popular)
    mailing = once("mailing", lambda: digest.weekly_mailing(blend, subscribed))
    once("outbox", lambda: digest.recommendation_outbox(
        blend, mailing.filter("test_flag").select("user_id", "email"), catalog.digest_items(t.catalog), settings.as_of,
        settings.brand, settings.base_url, bool(popular)))
    return mailing


def _stored(spark: SparkSession, tables_dir: str, name: str, given: DataFrame) -> DataFrame:
    """A stored table with the id of each row's run; empty where no run stored any."""
    schema = StructType([*given.schema.fields, StructField("run_id", StringType())])
    stored = read_if_stored(spark, stored_dir(spark, tables_dir, name), schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def _run_id(settings: RunSettings) -> str:
    """A recommender run is known by its version and time; repeating it stores nothing twice."""
    return f"{settings.new_model_version} {floor_second(settings.as_of)}"


def _store_recommendations(t: Tables, rows: DataFrame, settings: RunSettings) -> None:
    """Add a run's pairs to the stored recommendations, which begin with those of the data folder."""
    dated = lambda df: df.withColumn("run_date", F.to_date("date_added"))
    where = (F.col("model_version") == settings.new_model_version) & (F.col("run_date") == date_lit(settings.as_of))
    add_run(dated(rows), stored_dir(t.spark, t.base_dir, "recommendations"), dated(t.recommendations),
            ["model_version", "run_date"], _run_id(settings), where)


def _store_ab(t: Tables, rows: DataFrame, settings: RunSettings, run_id: str) -> None:
    """Add a version's arms to the stored assignments, which begin with those of the data folder."""
    add_run(rows, stored_dir(t.spark, t.base_dir, "ab_assignments"), t.ab_assignments, ["model_version"], run_id,
            F.col("model_version") == settings.new_model_version)


def stored_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendations as the recommender runs and merges of events left them; the given ones if there were none."""
    return CurrentTables(spark, tables_dir).recommendations


def stored_ab_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The A/B assignments as the recommender runs left them; the given ones if none ran yet."""
    given = Tables(spark, tables_dir).ab_assignments
    stored = read_if_stored(spark, stored_dir(spark, tables_dir, "ab_assignments"), given.schema)
    return given if stored is None else stored


def recommend_unadded_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Upcoming events nobody has added yet, for each user, by the topics of the events they added."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_unadded_events(activity.first_adds(t.selections, settings.as_of), t.catalog,
                                              settings.as_of, settings.max_recs)


def also_added_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """For each event's page, the upcoming events that its adders also added."""
    t = Tables(spark, tables_dir)
    firsts = materialise(spark, activity.first_adds(t.selections, settings.as_of), "also_added_events", "first_adds")
    return recommend.also_added_events(firsts, t.catalog, settings.as_of)


def recommendation_counts(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Users and pairs of a recommender run (both 0 when it is skipped)."""
    return recommend.recommendation_counts(_recommender(spark, tables_dir, settings).recommendations)


def write_recommendation_run(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Append a recommender run's pairs with one run stamp and version; returns the appended rows."""
    run = _recommender(spark, tables_dir, settings)
    stamp = floor_second(settings.as_of)
    rows = materialise(spark, recommend.recommendation_rows(
        run.recommendations, stamp, settings.new_model_version), "write_recommendation_run")
    if run.model is not None:
        _store_recommendations(Tables(spark, tables_dir), rows, settings)
    return rows


def assign_ab(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Seeded treated/control split of the modelled users."""
    t = Tables(spark, tables_dir)
    users = _cells(spark, tables_dir, settings).select("user_id").distinct()
    return recommend.assign_ab(users, t.accounts, settings.ab_seed, settings.new_model_version)


def write_ab_assignments(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Append the version's split to the A/B table, once more on every call; returns the appended rows."""
    split = assign_ab(spark, tables_dir, settings)
    rows = materialise(spark, recommend.ab_rows(split, floor_second(settings.as_of), settings.new_model_version),
                       "write_ab_assignments")
    _store_ab(Tables(spark, tables_dir), rows, settings, uuid.uuid4().hex)
    return rows


# ---- A/B evaluation ---------------------------------------------------------------------

def model_recommendations(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Every stored pair of the evaluated version, once per run."""
    return experiment.model_recommendations(Tables(spark, tables_dir).recommendations,
                                            settings.report_model_version)


def ab_members(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The evaluated version's assignments with current subscriptions."""
    t = Tables(spark, tables_dir)
    return experiment.ab_members(t.ab_assignments, t.accounts, settings.report_model_version)


def ab_recipients(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Users treated in the evaluated version's split."""
    t = Tables(spark, tables_dir)
    return experiment.ab_recipients(t.ab_assignments, t.accounts, settings.report_model_version)


def _adds_with_start(t: Tables, settings: RunSettings) -> DataFrame:
    return experiment.adds_with_start(t.selections, t.catalog, settings.report_min_date)


def adds_with_start(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """First add of each pair whose event starts within the report."""
    return _adds_with_start(Tables(spark, tables_dir), settings)


def _weekly(adds: DataFrame, settings: RunSettings) -> DataFrame:
    return experiment.weekly_user_adds(adds, settings.report_min_date, settings.report_max_date)


def weekly_user_adds(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Adds per user and report week of the event's start."""
    return _weekly(_adds_with_start(Tables(spark, tables_dir), settings), settings)


def _before_after(t: Tables, adds: DataFrame, settings: RunSettings) -> DataFrame:
    members = experiment.ab_members(t.ab_assignments, t.accounts, settings.report_model_version)
    return experiment.before_after_sets(_weekly(adds, settings), members, settings.recommendation_date)


def before_after_sets(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """A/B users' weekly adds labelled before or after the launch."""
    t = Tables(spark, tables_dir)
    return _before_after(t, _adds_with_start(t, settings), settings)


def ab_metrics(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Sum, mean and median weekly adds per arm, before and after the launch."""
    t = Tables(spark, tables_dir)
    return experiment.ab_metrics(_before_after(t, _adds_with_start(t, settings), settings))


def selection_source_counts(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """First adds of post-launch events per channel."""
    return experiment.selection_source_counts(_adds_with_start(Tables(spark, tables_dir), settings),
                                              settings.recommendation_date)


def recs_subscribed_pct(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Share of treated assignments whose users still subscribe."""
    return experiment.recs_subscribed_pct(ab_members(spark, tables_dir, settings))


def recs_selected_pct(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Share of the version's stored pairs that users added."""
    t = Tables(spark, tables_dir)
    return experiment.recs_selected_pct(
        experiment.model_recommendations(t.recommendations, settings.report_model_version),
        _adds_with_start(t, settings))


def ab_effect(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Whether each version's recommendations made users add more events, with the uncertainty."""
    t = Tables(spark, tables_dir)
    return experiment.ab_effect(t.ab_assignments, t.selections)


def production_report(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The production A/B report of the evaluated version, also written as one JSON file.

    First adds feed three of the four parts, so they are computed once and
    stored in the run folder before the parts are derived from them.
    """
    t = Tables(spark, tables_dir)
    adds = materialise(spark, _adds_with_start(t, settings), "production_report", "adds_with_start")
    version = settings.report_model_version
    members = experiment.ab_members(t.ab_assignments, t.accounts, version)
    report = experiment.production_report(
        experiment.ab_metrics(_before_after(t, adds, settings)),
        experiment.selection_source_counts(adds, settings.recommendation_date),
        experiment.recs_subscribed_pct(members),
        experiment.recs_selected_pct(experiment.model_recommendations(t.recommendations, version), adds),
        version, settings.report_max_date)
    # Each run writes its own copy, so a rerun never meets (or removes) an earlier report.
    name = experiment.report_name(version, settings.report_max_date)
    path = f"{run_folder(spark, 'reports/production')}/{name}.json"
    write_json_report(report, path)
    return spark.read.schema(report.schema).json(path)


# ---- mailings ---------------------------------------------------------------------------

def subscriber_lists(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Recipients of the daily, new-events and recommendation mailings."""
    return digest.subscriber_lists(Tables(spark, tables_dir).accounts)


def todays_recommendations(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Per user, the earliest-starting events among today's stored recommendations."""
    t = Tables(spark, tables_dir)
    return digest.todays_recommendations(t.recommendations, t.catalog, settings.as_of,
                                         settings.report_model_version, settings.max_recs)


def _mail_recipients(t: Tables, settings: RunSettings) -> DataFrame:
    """Treated users of the mailed version who still subscribe to recommendations."""
    return (experiment.ab_recipients(t.ab_assignments, t.accounts, settings.report_model_version)
            .filter(F.col("recommendation_subscribed").eqNullSafe(True)))


def _blend(t: Tables, settings: RunSettings) -> tuple[DataFrame, DataFrame, list[int]]:
    recipients = _mail_recipients(t, settings)
    todays = digest.todays_recommendations(t.recommendations, t.catalog, settings.as_of,
                                           settings.report_model_version, settings.max_recs)
    popular_ids = digest.popular_id_list(
        activity.popular_events(t.selections, t.catalog, settings.as_of, settings.n_popular))
    return digest.blend_popular(recipients, todays, popular_ids), recipients, popular_ids


def blend_popular(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Each recipient's recommended events followed by popular ones not recommended."""
    return _blend(Tables(spark, tables_dir), settings)[0]


def recommendation_outbox(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Personal recommendation messages, written to the outbox table."""
    t = Tables(spark, tables_dir)
    blend, recipients, popular_ids = _blend(t, settings)
    msgs = digest.recommendation_outbox(blend, recipients, catalog.digest_items(t.catalog), settings.as_of,
                                        settings.brand, settings.base_url, bool(popular_ids))
    return _write_outbox(spark, msgs, "recommendation_outbox", settings)


def daily_digest_outbox(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The day's digest messages, written to the outbox.

    A digest's body is the same for every recipient, so the outbox stores
    each body once and the recipients separately; the messages are their
    join, read back from the stored tables.
    """
    t = Tables(spark, tables_dir)
    bodies = digest.daily_digest_bodies(
        catalog.week_ahead_events(t.catalog, settings.as_of),
        catalog.newly_added_events(t.catalog, settings.as_of),
        catalog.digest_items(t.catalog), settings.as_of, settings.brand, settings.base_url)
    bodies = _write_outbox(spark, bodies, "daily_digest/bodies", settings)
    recipients = _write_outbox(spark, digest.digest_recipients(digest.subscriber_lists(t.accounts))
                               .join(bodies.select("digest"), "digest", "left_semi"),
                               "daily_digest/recipients", settings)
    return digest.address_digests(recipients, bodies)


def _write_outbox(spark: SparkSession, msgs: DataFrame, name: str, settings: RunSettings) -> DataFrame:
    """Add a run's messages to the outbox table and return them as stored.

    Each run writes once, into its own partition folder
    (``send_date=<day>/run_id=<id>``) of the table, so the outbox is one
    partitioned table across runs, a rerun never touches earlier rows, and
    the messages returned are read back from exactly this run's folder.
    """
    day = settings.as_of.date().isoformat()
    run_id = run_folder(spark, name).rsplit("/", 1)[-1]
    path = f"{table_dir(spark, f'outbox/{name}')}/send_date={day}/run_id={run_id}"
    msgs.write.mode("errorifexists").parquet(path)
    return spark.read.schema(msgs.schema).parquet(path)


# ---- change requests --------------------------------------------------------------------
#
# A change job returns what the requests of the data folder do to its raw
# tables, so its result does not depend on what ran before. The current tables
# (:mod:`eventlens.sources.versions`) take the requests they have not seen yet,
# judged by what earlier jobs left, and are published as the next version.

def current_tables(spark: SparkSession, tables_dir: str) -> CurrentTables:
    """The catalog, log and accounts of a data folder as the change jobs left them."""
    return CurrentTables(spark, tables_dir)


def _new_catalog_rows(spark: SparkSession, tables_dir: str, rows: DataFrame, order_col: str) -> DataFrame:
    """Rows with event ids of their own."""
    low, n = changes.id_span(rows, order_col)
    return changes.with_new_ids(rows, reserve_event_ids(spark, tables_dir, n), order_col, low)


def submit_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """New-event forms turned into catalog rows with fresh ids; invalid forms are quarantined.

    The returned rows are the accepted forms.
    """
    t = Tables(spark, tables_dir)
    accepted, rejects = changes.submit_events(t.event_forms)
    accepted = materialise(spark, accepted, "submit_events", "accepted")
    append_table(rejects, table_dir(spark, "quarantine/event_forms"))
    rows = _new_catalog_rows(spark, tables_dir, accepted, "seq")

    def add(now: CurrentTables) -> bool:
        new = now.unseen(rows, "submissions")
        return now.publish({"catalog_events": now.write("catalog_events", changes.append_to_catalog(now.catalog, new))})
    change_tables(spark, tables_dir, add)
    return accepted.select("seq", "title", "start_time", "end_time", "location", "description", "rsvp_date",
                           "rsvp_required", "ticketed_event", "source", "source_id", "date_added")


def edit_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Owners' edit forms applied to their events; one outcome per form."""
    t = Tables(spark, tables_dir)
    outcomes = materialise(spark, changes.edit_outcomes(t.event_forms, t.catalog), "edit_events", "outcomes")

    def edit(now: CurrentTables) -> bool:
        forms = now.unseen(t.event_forms.filter(F.col("edit_id").isNotNull()), "edits")
        edited = changes.apply_edits(now.catalog, changes.edit_outcomes(forms, now.catalog))
        return now.publish({"catalog_events": now.write("catalog_events", edited)})
    change_tables(spark, tables_dir, edit)
    return outcomes.select("seq", "edit_id", "outcome", "winner")


def delete_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Deletion requests processed in order; deleted events lose their selections too.

    The log is not rewritten: the ids of the deleted events are stored, and
    whoever reads the current selections leaves them out. One version names
    them and the new catalog, so no reader sees one without the other.
    """
    t = Tables(spark, tables_dir)
    outcomes = materialise(spark, changes.deletion_outcomes(t.deletion_requests, t.catalog),
                           "delete_events", "outcomes")

    def delete(now: CurrentTables) -> bool:
        judged = changes.deletion_outcomes(now.unseen(t.deletion_requests, "deletions"), now.catalog)
        return _publish_without(now, judged.filter(F.col("outcome") == "deleted").select("event_id"), now.catalog)
    change_tables(spark, tables_dir, delete)
    return outcomes.select("seq", "event_id", "outcome")


def _publish_without(now: CurrentTables, gone: DataFrame, catalog_rows: DataFrame) -> bool:
    """Publish a catalog, and remove events from it and their selections from the log."""
    removed = now.write("removed_events", gone)
    gone = now.spark.read.schema("event_id long").parquet(removed)
    kept = catalog_rows.join(gone.withColumnRenamed("event_id", "id"), "id", "left_anti").select(*schemas.CATALOG_COLUMNS)
    return now.publish({"catalog_events": now.write("catalog_events", kept)}, removed)


def apply_event_requests(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The catalog after all event forms and deletions, each acting on what the earlier ones left.

    Requests that changed nothing are quarantined with the reason.
    """
    t = Tables(spark, tables_dir)
    outcomes = materialise(spark, changes.event_request_outcomes(t.event_forms, t.deletion_requests, t.catalog),
                           "apply_event_requests", "outcomes")
    refused = ~F.col("outcome").isin("added", "edited", "deleted")
    append_table(outcomes.filter(refused).select("kind", "seq", "event_id", "user_id", F.col("outcome").alias("reason")),
                 table_dir(spark, "quarantine/event_requests"))
    final = materialise(spark, changes.apply_event_requests(t.catalog, t.event_forms, outcomes),
                        "apply_event_requests", "catalog")
    low, n = changes.id_span(final, "form_seq")
    first_id = reserve_event_ids(spark, tables_dir, n)

    def apply(now: CurrentTables) -> bool:
        new_forms = now.unseen(t.event_forms.filter(F.col("edit_id").isNull()), "submissions")
        forms = new_forms.unionByName(now.unseen(t.event_forms.filter(F.col("edit_id").isNotNull()), "edits"))
        deletions = now.unseen(t.deletion_requests, "deletions")
        judged, after = outcomes, final
        if not now.untouched():
            judged = materialise(spark, changes.event_request_outcomes(forms, deletions, now.catalog),
                                 "apply_event_requests", "new_outcomes")
            after = changes.apply_event_requests(now.catalog, forms, judged)
        added = changes.with_new_ids(after.filter("form_seq is not null"), first_id, "form_seq", low)
        whole = after.filter("form_seq is null").unionByName(added)
        return _publish_without(now, judged.filter("outcome = 'deleted'").select("event_id"), whole)
    change_tables(spark, tables_dir, apply)
    return final.select(F.col("id").alias("old_id"), "form_seq", "edit_seq", "title", "start_time", "end_time",
                        "location", "source_id", "date_added")


def merge_event_copies(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Events that were inserted again instead of updated, merged into one, with the adds of all copies.

    The merged catalog is published. The log and the recommendations are not
    rewritten: the ids of the copies are stored, and whoever reads the current
    tables finds the kept id instead.
    """
    t = Tables(spark, tables_dir)
    merged = materialise(spark, catalog.merge_event_copies(t.catalog), "merge_event_copies", "catalog")
    moved = materialise(spark, catalog.moved_event_ids(t.catalog), "merge_event_copies", "moved")

    def merge(now: CurrentTables) -> bool:
        events, ids = merged, moved
        if not now.untouched():
            events, ids = catalog.merge_event_copies(now.catalog), catalog.moved_event_ids(now.catalog)
        return now.publish_merged(events.drop("copies"), ids)
    change_tables(spark, tables_dir, merge)
    return activity.adds_of_merged_events(merged, moved, t.selections)


def register_users(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Accounts for first-time users; the created ones join the current accounts."""
    t = Tables(spark, tables_dir)
    new = materialise(spark, changes.register_users(t.sign_ins, t.accounts), "register_users")

    def register(now: CurrentTables) -> bool:
        found = changes.register_users(now.unseen(t.sign_ins, "sign_ins"), now.accounts)
        created = found.filter(F.col("outcome") == "created").select(*t.accounts.columns)
        return now.publish({"accounts": now.write("accounts", now.accounts.unionByName(created))})
    change_tables(spark, tables_dir, register)
    return new


def apply_preference_changes(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Accounts after the settings requests."""
    t = Tables(spark, tables_dir)
    after = lambda requests, accounts: changes.apply_preference_changes(
        changes.preference_changes(requests, accounts), accounts)
    updated = materialise(spark, after(t.preference_requests, t.accounts), "apply_preference_changes")

    def apply(now: CurrentTables) -> bool:
        requests = now.unseen(t.preference_requests, "settings")
        accounts = updated if now.untouched() else after(requests, now.accounts)
        return now.publish({"accounts": now.write("accounts", accounts)})
    change_tables(spark, tables_dir, apply)
    return updated.select("id", "email", "daily_subscribed", "recommendation_subscribed", "newevents_subscribed")


def apply_account_requests(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The accounts after all sign-ins and settings requests, each acting on what the earlier ones left."""
    t = Tables(spark, tables_dir)
    final = materialise(spark, changes.apply_account_requests(t.accounts, t.sign_ins, t.preference_requests),
                        "apply_account_requests")

    def apply(now: CurrentTables) -> bool:
        sign_ins, requests = now.unseen(t.sign_ins, "sign_ins"), now.unseen(t.preference_requests, "settings")
        after = final if now.untouched() else changes.apply_account_requests(now.accounts, sign_ins, requests)
        return now.publish({"accounts": now.write("accounts", after.select(*t.accounts.columns))})
    change_tables(spark, tables_dir, apply)
    return final.select("id", "email", "daily_subscribed", "recommendation_subscribed", "newevents_subscribed",
                        "created_at", "user_type", "sign_in_seq")


def export_tables_csv(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """CSV exports of the catalog, the selection log and the accounts; rows written per table, counted on the way."""
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "export_tables_csv")
    written = []
    for name, df in exports.export_frames(t.catalog, t.selections, t.accounts).items():
        seen = Observation()
        write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{root}/{name}")
        written.append((name, seen.get["rows"]))
    return spark.createDataFrame(written, "name string, rows long")


def scan_tables(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Every raw table read with its declared schema: rows, keys, repeats and null keys."""
    parts = [table_profile(validate_schema(spark, tables_dir, name), name) for name in schemas.TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- page ingestion ---------------------------------------------------------------------

def extract_listing_links(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Event links of every listing page, in page order."""
    return ingest.extract_listing_links(Tables(spark, tables_dir).event_pages)


def key_event_links(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """One URL per page key among the listing links."""
    pages = Tables(spark, tables_dir).event_pages
    return ingest.key_event_links(ingest.extract_listing_links(pages), pages)


def extract_event_fields(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Label/value pairs of every detail page."""
    return ingest.extract_event_fields(Tables(spark, tables_dir).event_pages)


def _records(spark: SparkSession, pages: DataFrame, job: str) -> DataFrame:
    """Typed records of detail pages, stored once in the run folder (they feed several steps)."""
    records = ingest.type_event_records(ingest.extract_event_fields(pages), pages)
    return materialise(spark, records, job, "records")


def type_event_records(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Typed catalog record or reject reason of every detail page; rejects are quarantined.

    The full records (all 31 content columns) stay in the run folder; the
    result shows the key, the typed times, dates and flags, and the reason.
    """
    records = _records(spark, Tables(spark, tables_dir).event_pages, "type_event_records")
    append_table(records.filter(F.col("reject_reason").isNotNull()).select("page_id", "url", "reject_reason"),
                 table_dir(spark, "quarantine/event_pages"))
    return records.select("page_id", "source_id", "title", "start_time", "end_time", "rsvp_date", "ad_day_one",
                          "ad_day_two", "intranet_homepage", "public_site", "in_daily_email", "ticketed_event",
                          "rsvp_required", "location", "description", "reject_reason")


def _upsert(spark: SparkSession, tables_dir: str, records: DataFrame, settings: RunSettings, job: str) -> DataFrame:
    """The raw catalog after merging typed records; the current one takes them too.

    New rows have the same ids in both. The current catalog takes each page
    once per job and run time, so a repeated run changes nothing.
    """
    low, n = changes.id_span(records, "page_id")
    first_id = reserve_event_ids(spark, tables_dir, n)
    raw = Tables(spark, tables_dir).catalog
    merged = materialise(spark, ingest.upsert_scraped_events(raw, records, settings.as_of, first_id, low), job, "merged")

    def merge(now: CurrentTables) -> bool:
        pages = now.unseen(records, f"{job} as of {settings.as_of}", "page_id")
        rows = merged if now.untouched() else ingest.upsert_scraped_events(
            now.catalog, pages, settings.as_of, first_id, low, resumed=True)
        return now.publish({"catalog_events": now.write("catalog_events", rows.select(*schemas.CATALOG_COLUMNS))})
    change_tables(spark, tables_dir, merge)
    return merged


def upsert_scraped_events(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Catalog after merging every accepted detail page."""
    records = _records(spark, Tables(spark, tables_dir).event_pages, "upsert_scraped_events")
    merged = _upsert(spark, tables_dir, records, settings, "upsert_scraped_events")
    return merged.select("id", "source_id", "title", "start_time", "location", "source", "date_added", "action")


def ingest_counts(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Inserted and updated rows of a page ingest, and rejected pages."""
    records = _records(spark, Tables(spark, tables_dir).event_pages, "ingest_counts")
    return ingest.ingest_counts(_upsert(spark, tables_dir, records, settings, "ingest_counts"), records)


def _linked_records(spark: SparkSession, pages: DataFrame, job: str) -> DataFrame:
    """Typed records of the detail pages that some listing page links."""
    linked = ingest.linked_detail_pages(ingest.detail_pages(pages), ingest.extract_listing_links(pages))
    return _records(spark, linked, job)


def ingest_event_pages(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The scheduled ingest: linked detail pages typed, keyed and merged into the catalog.

    Rejected pages are quarantined with their reason, and the run's counts are
    appended to a table of ingests. A stopped run has published nothing, so it
    can be started again.
    """
    records = _linked_records(spark, Tables(spark, tables_dir).event_pages, "ingest_event_pages")
    append_table(records.filter(F.col("reject_reason").isNotNull()).select("page_id", "url", "reject_reason"),
                 table_dir(spark, "quarantine/event_pages"))
    merged = _upsert(spark, tables_dir, records, settings, "ingest_event_pages")
    append_table(ingest.ingest_counts(merged, records).withColumn("as_of", ts_lit(settings.as_of)),
                 table_dir(spark, "ingests"))
    return merged.select("id", "source_id", "title", "start_time", "location", "source", "date_added", "action")


def ingest_log(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Rows inserted and updated and pages rejected by each day's ingest, when the days follow each other.

    The rows are kept in a stored log with one row per day; a repeated run
    adds only days that the log does not have.
    """
    t = Tables(spark, tables_dir)
    log = materialise(spark, ingest.ingest_log(t.catalog, _linked_records(spark, t.event_pages, "ingest_log")),
                      "ingest_log")
    path = stored_dir(spark, tables_dir, "ingest_log")
    stored = read_if_stored(spark, path, log.schema)
    append_table(log if stored is None else log.join(stored.select("run_date"), "run_date", "left_anti"), path)
    return log


def change_notices(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Notices for users whose added events the latest page ingest moved to another time or place."""
    t = Tables(spark, tables_dir)
    records = _records(spark, t.event_pages, "change_notices")
    merged = ingest.upsert_scraped_events(t.catalog, records, settings.as_of, 0, 0)
    moved = materialise(spark, ingest.moved_events(t.catalog, merged.filter("action = 'updated'"), settings.as_of),
                        "change_notices", "moved")
    return _write_outbox(spark, ingest.change_notices(moved, t.selections, t.accounts, settings.as_of),
                         "change_notices", settings)


# ---- backtest ---------------------------------------------------------------------------

def _pair_first_adds(spark: SparkSession, tables_dir: str, inputs: str) -> DataFrame:
    """First adds of every pair, stored once per state of the log."""
    return compute_once(spark, tables_dir, f"first adds of {inputs}",
                        lambda: activity.pair_first_adds(Tables(spark, tables_dir).selections))


def _backtest_fits(spark: SparkSession, tables_dir: str, settings: RunSettings) -> tuple[DataFrame, DataFrame]:
    """Scored pairs (cutoff, k, user_id, event_id, score) and modelled users (cutoff, user_id) of every cutoff.

    One factorisation a cutoff serves all compared ranks, and pairs above the
    lowest threshold all thresholds. They are stored by their parameters and
    the state of the raw tables, so that all backtest jobs share them.
    """
    m = settings.model
    ranks = sorted({m.k, *settings.compared_ranks})
    least = min(m.threshold, *settings.compared_thresholds)
    cutoffs = backtest.weekly_cutoffs(settings.backtest_start, settings.backtest_end)
    inputs = CurrentTables(spark, tables_dir).input_state("selections", "catalog_events")
    key = f"{ranks} {least} {m.min_actions} {m.recency_days} {settings.backtest_start} {settings.backtest_end} of {inputs}"

    def fit() -> DataFrame:
        t = Tables(spark, tables_dir)
        pair_firsts = _pair_first_adds(spark, tables_dir, inputs)
        first_copies = materialise(spark, catalog.dedupe_catalog_copies(t.catalog).select("id", "start_time"),
                                   "backtest", "first_copies")

        def model(cutoff):
            runs = recommend.run_ranks(spark, t.selections, t.catalog, cutoff, m.min_actions, m.recency_days, ranks,
                                       least, pair_firsts=pair_firsts, first_copies=first_copies)
            parts = [run.recommendations.withColumn("k", F.lit(k)) for k, run in runs.items()]
            scored = parts[0]
            for part in parts[1:]:
                scored = scored.unionByName(part)
            return scored, runs[m.k].cells.select("user_id").distinct()
        run = backtest.run_backtest(model, cutoffs)
        return run.recommendations.unionByName(run.users, allowMissingColumns=True)
    fits = compute_once(spark, tables_dir, f"backtest fits {key}", fit)
    return fits.filter("event_id is not null"), fits.filter("event_id is null").select("cutoff", "user_id")


def _backtest(spark: SparkSession, tables_dir: str, settings: RunSettings) -> tuple[backtest.BacktestRun, DataFrame]:
    """The recommender's picks at every cutoff, and the first adds to compare them with."""
    scored, users = _backtest_fits(spark, tables_dir, settings)
    m = settings.model
    picks = scored.filter((F.col("k") == m.k) & (F.col("score") > m.threshold)).select("cutoff", "user_id", "event_id")
    inputs = CurrentTables(spark, tables_dir).input_state("selections", "catalog_events")
    return backtest.BacktestRun(picks, users), _pair_first_adds(spark, tables_dir, inputs)


def backtest_recommendations(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The weekly backtest: per-cutoff counts; totals, per-user outcomes and the report are written."""
    return backtest_report(spark, tables_dir, settings).select(F.inline("cutoffs"))


def backtest_report(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The weekly backtest's summary document (settings, totals, per-cutoff counts) as one nested row.

    It is written as one JSON file named by version and run stamp, with the
    per-user outcomes beside it, and read back.
    """
    run, pair_firsts = _backtest(spark, tables_dir, settings)
    cutoffs = backtest.weekly_cutoffs(settings.backtest_start, settings.backtest_end)
    summary = backtest.cutoff_summary(run, cutoffs, spark)
    outcomes = materialise(spark, _outcomes(run, pair_firsts, settings), "backtest_report", "outcomes")
    m = settings.model
    report = backtest.backtest_report(
        backtest.backtest_totals(outcomes), summary, settings.new_model_version,
        {"min_user_actions": m.min_actions, "max_recent_action_days": int(m.recency_days), "vector_size": m.k,
         "threshold": m.threshold},
        settings.backtest_start, settings.backtest_end)
    folder = run_folder(spark, "reports/backtest")
    path = f"{folder}/{backtest.report_name(settings.new_model_version, settings.as_of)}.json"
    write_json_report(report, path)
    outcomes.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{folder}/users")
    return spark.read.schema(report.schema).json(path)


def compare_backtest_models(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The backtest's totals for each compared rank and threshold, and for recommending what is popular."""
    scored, users = _backtest_fits(spark, tables_dir, settings)
    _, pair_firsts = _backtest(spark, tables_dir, settings)
    compared = {f"svd-{k}-{x}": (k, float(x)) for k in settings.compared_ranks for x in settings.compared_thresholds}
    compared["popular"] = (0, 0.0)      # no factorisation has rank 0
    picks = scored.select(F.col("k").alias("model"), "user_id", "event_id", "score")
    first_copies = catalog.dedupe_catalog_copies(Tables(spark, tables_dir).catalog).select("id", "start_time")
    for cutoff in backtest.weekly_cutoffs(settings.backtest_start, settings.backtest_end):
        modelled = users.filter(F.col("cutoff") == ts_lit(cutoff)).select("user_id")
        popular = recommend.popular_picks(pair_firsts, first_copies, modelled, cutoff, settings.n_popular)
        picks = picks.unionByName(popular.select(F.lit(0).alias("model"), "user_id", "event_id", F.lit(1.0).alias("score")))
    return backtest.compare_settings(compared, picks, users, pair_firsts, settings.backtest_end)


def union_recommendations(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Each backtested user's recommendations across all cutoffs."""
    return backtest.union_recommendations(_backtest(spark, tables_dir, settings)[0])


def actual_add_sets(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Each backtested user's actual adds up to the end date."""
    return backtest.actual_add_sets(*_backtest(spark, tables_dir, settings), settings.backtest_end)


def _outcomes(run: backtest.BacktestRun, pair_firsts: DataFrame, settings: RunSettings) -> DataFrame:
    return backtest.classify_outcomes(backtest.actual_add_sets(run, pair_firsts, settings.backtest_end),
                                      backtest.union_recommendations(run))


def classify_outcomes(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Correct, missed and unchosen events of each backtested user."""
    return _outcomes(*_backtest(spark, tables_dir, settings), settings)


def backtest_totals(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Backtest outcomes totalled and expressed as percentages of recommendations."""
    return backtest.backtest_totals(_outcomes(*_backtest(spark, tables_dir, settings), settings))


# ---- streams ----------------------------------------------------------------------------

def _log_glob(tables_dir: str, name: str) -> str:
    """Stream source of a log: its folder or file, matched by a glob so either works."""
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _stream_paths(spark: SparkSession, tables_dir: str, job: str, quarantine: bool = False) -> logs.StreamPaths:
    """A stream's output and progress, kept per data folder: the next run goes on where the last one ended.

    Logs grow by new files. A file that was read is known by its path and not
    read again, so rows written into it later are missed.
    """
    root = stored_dir(spark, tables_dir, f"streams/{job}")
    return logs.StreamPaths(f"{root}/output", f"{root}/checkpoint", f"{root}/quarantine" if quarantine else None)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def ingest_selection_stream(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The selection log streamed into a day-partitioned table, each valid id once."""
    return _landed(spark, _land_selections(spark, tables_dir).output, schemas.SELECTIONS)


def _land_selections(spark: SparkSession, tables_dir: str) -> logs.StreamPaths:
    ensure_session_defaults(spark)
    paths = _stream_paths(spark, tables_dir, "selections", quarantine=True)
    _await(logs.land_selections(logs.log_stream(spark, _log_glob(tables_dir, "selections"), schemas.SELECTIONS),
                                paths))
    return paths


def _landed(spark: SparkSession, path: str, schema: StructType, *more: str) -> DataFrame:
    """A landed table with its day; empty where the stream had no such row yet."""
    whole = StructType([*schema.fields, *[StructField(c, StringType()) for c in more], StructField("day", DateType())])
    stored = read_if_stored(spark, path, whole)
    return spark.createDataFrame([], whole) if stored is None else stored


def quarantined_selections(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The selections that the landing stream refused, with the first rule they break.

    It lands what is new first, with the progress of ``ingest_selection_stream``; the two must not run at once.
    """
    return _landed(spark, _land_selections(spark, tables_dir).quarantine, schemas.SELECTIONS, "reason")


def ingest_search_stream(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The search log streamed into a day-partitioned table, each id once."""
    ensure_session_defaults(spark)
    paths = _stream_paths(spark, tables_dir, "searches")
    _await(logs.land_searches(logs.log_stream(spark, _log_glob(tables_dir, "search_log"), schemas.SEARCH_LOG),
                              paths))
    return _landed(spark, paths.output, schemas.SEARCH_LOG)


def stream_event_popularity(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Running add, view and adder counts per event over the selection stream."""
    ensure_session_defaults(spark)
    counts = _stream_paths(spark, tables_dir, "event_popularity/counts")
    adders = _stream_paths(spark, tables_dir, "event_popularity/adders")
    stream = logs.log_stream(spark, _log_glob(tables_dir, "selections"), schemas.SELECTIONS)
    _await(*logs.event_popularity_stream(stream, counts, adders))
    return logs.event_popularity(spark, counts.output, adders.output)


def stream_channel_counts(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Running selections per event-time hour, channel and type over the stream."""
    ensure_session_defaults(spark)
    paths = _stream_paths(spark, tables_dir, "channel_counts")
    stream = logs.log_stream(spark, _log_glob(tables_dir, "selections"), schemas.SELECTIONS)
    _await(logs.channel_counts_stream(stream, paths))
    return logs.channel_counts(spark, paths.output)


def calendar_payload_json(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The calendar-entry payload of every timed event as the JSON document a calendar API takes."""
    return catalog.calendar_payload_json(catalog.calendar_payloads(Tables(spark, tables_dir).catalog))
