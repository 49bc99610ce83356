"""Change requests applied as batch jobs: event forms, deletions, sign-ins and settings.

Each operator takes a table of requests (ordered by ``seq``) and the table
they change, and returns a per-request outcome or the new table. Parquet
folders are immutable, so the caller publishes the new table as the next
version (see :mod:`eventlens.sources.versions`).

Most sequential effects -- the latest request winning, an earlier deletion
making a later one miss -- are expressed as per-key aggregates (``max_by``,
``min`` of a qualifying ``seq``) rather than by replaying requests one by one,
so a batch of any size is one distributed plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import empty_to_null
from eventlens.schemas import CATALOG_COLUMNS
from eventlens.session import checkpoint_dir

FORM_DATE = "yyyy-MM-dd"
FORM_TIME = "HH:mm"
# Catalog columns filled from an event form (besides source and source_id).
FORM_COLUMNS = ["title", "start_time", "end_time", "location", "description", "rsvp_date",
                "rsvp_email_url", "rsvp_required", "ticketed_event", "ticketed_event_instructions",
                "contact_name", "contact_email"]
# Text fields the browser requires on a form.
REQUIRED_FORM_FIELDS = ["title", "date", "start_time", "end_time", "location"]


def _filled(c: str) -> Column:
    return F.coalesce(F.trim(F.col(c)) != "", F.lit(False))


def _form_date(c: Column) -> Column:
    return F.try_to_date(c, FORM_DATE)


def _form_timestamp(date_text: Column, time_text: Column) -> Column:
    return F.try_to_timestamp(F.concat(date_text, F.lit(" "), time_text),
                              F.lit(f"{FORM_DATE} {FORM_TIME}")).cast("timestamp_ntz")


def form_problem() -> Column:
    """Why a form is invalid (the first failing rule), or NULL when it is valid."""
    checks = [(f"missing_{c}", ~_filled(c)) for c in REQUIRED_FORM_FIELDS]
    checks += [
        ("bad_date", _form_date(F.col("date")).isNull()),
        ("bad_start_time", F.try_to_timestamp(F.col("start_time"), F.lit(FORM_TIME)).isNull()),
        ("bad_end_time", F.try_to_timestamp(F.col("end_time"), F.lit(FORM_TIME)).isNull()),
        ("past_date", _form_date(F.col("date")) < F.to_date("requested_at")),
    ]
    out = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        out = F.when(bad, F.lit(name)).otherwise(out)
    return out


def form_columns() -> list[Column]:
    """The catalog columns a form sets, as the browser's text becomes typed values."""
    return [
        empty_to_null(F.col("title")).alias("title"),
        _form_timestamp(F.col("date"), F.col("start_time")).alias("start_time"),
        _form_timestamp(F.col("date"), F.col("end_time")).alias("end_time"),
        empty_to_null(F.col("location")).alias("location"),
        empty_to_null(F.col("description")).alias("description"),
        _form_date(empty_to_null(F.col("rsvp_deadline"))).alias("rsvp_date"),
        empty_to_null(F.col("rsvp_email_url")).alias("rsvp_email_url"),
        F.coalesce(F.col("rsvp_email_url") != "", F.lit(False)).alias("rsvp_required"),
        F.coalesce(F.col("ticketed_event_instructions") != "", F.lit(False)).alias("ticketed_event"),
        empty_to_null(F.col("ticketed_event_instructions")).alias("ticketed_event_instructions"),
        empty_to_null(F.col("contact_name")).alias("contact_name"),
        empty_to_null(F.col("contact_email")).alias("contact_email"),
    ]


def submit_events(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New-event forms as catalog rows owned by the submitter, and the rejected forms.

    Returns (accepted, rejects): accepted rows carry ``seq`` and every
    form-derived catalog column plus source, source_id and date_added;
    rejects carry ``seq`` and ``reason``.
    """
    new = forms.filter(F.col("edit_id").isNull()).withColumn("_problem", form_problem())
    accepted = new.filter(F.col("_problem").isNull()).select(
        "seq", *form_columns(), F.lit("user").alias("source"), F.col("user_id").alias("source_id"),
        F.col("requested_at").alias("date_added"))
    rejects = new.filter(F.col("_problem").isNotNull()).select("seq", "user_id", F.col("_problem").alias("reason"))
    return accepted, rejects


def id_span(rows: DataFrame, order_col: str) -> tuple[int, int]:
    """Smallest value of a whole-number column, and how many ids ``with_new_ids`` takes."""
    low, high = rows.agg(F.min(order_col), F.max(order_col)).first()
    return (low, high - low + 1) if low is not None else (0, 0)


def with_new_ids(rows: DataFrame, first_id: int, order_col: str, low: int) -> DataFrame:
    """Give rows ids from ``first_id`` on, by their distance from ``low`` in ``order_col``.

    ``order_col`` must be unique among ``rows`` (a request ``seq`` or a page
    id), so ids are unique and need no sort.
    """
    return rows.withColumn("id", (F.lit(first_id - low) + F.col(order_col)).cast("bigint"))


def append_to_catalog(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """The catalog plus new rows (which must already carry ids), in catalog column order."""
    filled = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in CATALOG_COLUMNS])
    return catalog.select(*CATALOG_COLUMNS).unionByName(filled.select(
        *[filled[c].cast(catalog.schema[c].dataType).alias(c) for c in CATALOG_COLUMNS]))


def edit_outcomes(forms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Outcome of every edit form: applied, not_owner, missing or invalid, and the winners.

    The winner of an event is its applied form with the greatest ``seq``.
    """
    edits = forms.filter(F.col("edit_id").isNotNull())
    owners = catalog.select(F.col("id").alias("edit_id"), F.col("source_id").alias("_owner"))
    labelled = edits.join(owners, "edit_id", "left").withColumn(
        "outcome",
        F.when(F.col("_owner").isNull(), "missing")
        .when(F.col("_owner") != F.col("user_id"), "not_owner")
        .when(form_problem().isNotNull(), "invalid")
        .otherwise("applied"))
    last = (labelled.filter(F.col("outcome") == "applied").groupBy("edit_id")
            .agg(F.max("seq").alias("_last")))
    return labelled.join(last, "edit_id", "left").withColumn(
        "winner", F.coalesce(F.col("seq") == F.col("_last"), F.lit(False))).drop("_last", "_owner")


def apply_edits(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog with each winning edit's form columns written over its event.

    Identity and provenance (id, source, source_id, date_added) are kept.
    """
    winners = outcomes.filter("winner").select(F.col("edit_id").alias("id"), *form_columns())
    renamed = winners.select("id", *[F.col(c).alias(f"_new_{c}") for c in FORM_COLUMNS],
                             F.lit(True).alias("_edited"))
    joined = catalog.join(renamed, "id", "left")
    return joined.select(*[
        (F.when(F.col("_edited"), F.col(f"_new_{c}").cast(catalog.schema[c].dataType)).otherwise(F.col(c))
         if c in FORM_COLUMNS else F.col(c)).alias(c)
        for c in CATALOG_COLUMNS])


def deletion_outcomes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Outcome of every deletion request: deleted, passed, not_owner or missing.

    A request deletes when its user owns the event and the event starts at
    or after the request. Once an event is deleted, later requests for it
    find nothing ('missing'): per event, the first deleting ``seq`` is
    found by one grouped minimum and compared with each request's ``seq``.
    """
    events = catalog.select(F.col("id").alias("event_id"), F.col("source_id").alias("_owner"),
                            F.col("start_time").alias("_start"))
    r = requests.join(events, "event_id", "left")
    owned = F.col("_owner").isNotNull() & (F.col("_owner") == F.col("user_id"))
    deletes = owned & F.coalesce(F.col("_start") >= F.col("requested_at"), F.lit(False))
    r = r.withColumn("_deletes", deletes)
    first = r.filter("_deletes").groupBy("event_id").agg(F.min("seq").alias("_first"))
    r = r.join(first, "event_id", "left")
    outcome = (F.when(F.col("_owner").isNull() | (F.col("seq") > F.coalesce(F.col("_first"), F.col("seq"))),
                      "missing")
               .when(F.col("seq") == F.col("_first"), "deleted")
               .when(owned, "passed")
               .otherwise("not_owner"))
    return r.select("seq", "event_id", "user_id", "requested_at", outcome.alias("outcome"))


def event_request_outcomes(forms: DataFrame, deletions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Outcome of every form and deletion request when they act one at a time.

    Order: ``requested_at``, forms before deletions, then ``seq``. Columns:
    ``kind`` ('form' or 'deletion'), ``seq``, ``event_id`` (null for a new
    event), ``at`` (the place in that order) and ``outcome``: added, edited,
    deleted, or why the request changed nothing (missing, not_owner, passed,
    or the form's problem).

    Only an event's owner changes it, and owners never change. So an event's
    state before a deletion is its start time after the last edit before it,
    and all later requests miss the event once the first deletion succeeds.
    Those two facts are a window over the owner's narrow requests and a
    minimum per event; the forms' texts are not moved.
    """
    at = lambda kind: F.struct("requested_at", F.lit(kind).alias("kind"), "seq").alias("at")
    text = [c for c in forms.columns if c not in ("seq", "requested_at", "user_id", "edit_id")]
    checked = forms.withColumn("problem", form_problem()).withColumn(
        "new_start", F.when(F.col("problem").isNull(), _form_timestamp(F.col("date"), F.col("start_time")))).drop(*text)
    requests = checked.select(F.lit("form").alias("kind"), "seq", F.col("edit_id").alias("event_id"), "user_id",
                              "requested_at", at(0), "problem", "new_start").unionByName(
        deletions.select(F.lit("deletion").alias("kind"), "seq", "event_id", "user_id", "requested_at", at(1)),
        allowMissingColumns=True)
    added = (F.col("kind") == "form") & F.col("event_id").isNull()
    events = catalog.select(F.col("id").alias("event_id"), F.col("source_id").alias("owner"),
                            F.col("start_time").alias("old_start"))
    known = requests.filter(~added).join(events, "event_id", "left").withColumn(
        "owned", F.coalesce(F.col("owner") == F.col("user_id"), F.lit(False)))

    before = Window.partitionBy("event_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    own = known.filter("owned and problem is null").select("event_id", "kind", "at", "requested_at", "old_start",
                                                           "new_start")
    start = F.coalesce(F.last("new_start", ignorenulls=True).over(before), "old_start")
    gone = (own.withColumn("start", start).filter((F.col("kind") == "deletion") & (F.col("start") >= F.col("requested_at")))
            .groupBy("event_id").agg(F.min("at").alias("gone_at")))
    outcome = (F.when(F.col("owner").isNull() | (F.col("at") > F.col("gone_at")), "missing")
               .when(~F.col("owned"), "not_owner")
               .when(F.col("problem").isNotNull(), F.col("problem"))
               .when(F.col("kind") == "form", "edited")
               .when(F.col("at") == F.col("gone_at"), "deleted")
               .otherwise("passed"))
    columns = ["kind", "seq", "event_id", "user_id", "at"]
    return known.join(gone, "event_id", "left").select(*columns, outcome.alias("outcome")).unionByName(
        requests.filter(added).select(*columns, F.coalesce("problem", F.lit("added")).alias("outcome")))


def apply_event_requests(catalog: DataFrame, forms: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog after requests of the given outcomes, one row per event.

    Besides the catalog's columns (``id`` is null for added events) each row
    has ``form_seq``, the form that added it, and ``edit_seq``, the last edit.
    """
    deleted = outcomes.filter("outcome = 'deleted'").select(F.col("event_id").alias("id"))
    last = (outcomes.filter("outcome = 'edited'").groupBy("event_id").agg(F.max_by("seq", "at").alias("seq"))
            .join(forms, "seq").select(F.col("event_id").alias("id"), F.col("seq").alias("edit_seq"), *form_columns()))
    new = {c: f"_new_{c}" for c in FORM_COLUMNS}
    edited = F.col("edit_seq").isNotNull()
    kept = catalog.join(deleted, "id", "left_anti").join(last.withColumnsRenamed(new), "id", "left").select(
        *[F.when(edited, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in CATALOG_COLUMNS],
        F.lit(None).cast("bigint").alias("form_seq"), "edit_seq")
    added, _ = submit_events(forms.join(outcomes.filter("outcome = 'added'").select("seq"), "seq", "left_semi"))
    return kept.unionByName(added.withColumnRenamed("seq", "form_seq"), allowMissingColumns=True)


def register_users(sign_ins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts for first-time users, with the outcome 'created' or 'email_taken'.

    A user's first sign-in (lowest ``seq``) decides. Its email is taken when
    an existing account holds it, ignoring case, or when an earlier new user
    (by first sign-in) claims it first.
    """
    new = (sign_ins.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_anti")
           .groupBy("user_id").agg(F.min(F.struct("seq", "email", "requested_at")).alias("f"))
           .select(F.col("user_id").alias("id"), "f.seq", "f.email", "f.requested_at")
           .withColumn("_email_lc", F.lower("email")))
    held = accounts.select(F.lower("email").alias("_email_lc"), F.lit(True).alias("_held")).distinct()
    first_claim = new.groupBy("_email_lc").agg(F.min("seq").alias("_first_seq"))
    labelled = new.join(held, "_email_lc", "left").join(first_claim, "_email_lc")
    taken = F.coalesce(F.col("_held"), F.lit(False)) | (F.col("seq") != F.col("_first_seq"))
    return labelled.select(
        "id", "email", F.lit(True).alias("daily_subscribed"), F.lit(True).alias("recommendation_subscribed"),
        F.lit(True).alias("newevents_subscribed"), F.col("requested_at").alias("created_at"),
        F.lit("user").alias("user_type"),
        F.when(taken, "email_taken").otherwise("created").alias("outcome"))


# Settings fields of a request in priority order, with the account column each changes.
PREFERENCE_FIELDS = [("email", "email"), ("daily_subscription", "daily_subscribed"),
                     ("newevents_subscription", "newevents_subscribed"),
                     ("recommendation_subscription", "recommendation_subscribed")]


def _applied_emails(claims: DataFrame, accounts: DataFrame) -> DataFrame:
    """Which claims of an email address apply when requests act one at a time: (at, user_id, creates, applied).

    ``claims`` holds ``at`` (the place in the order), ``user_id``, the
    lower-cased ``address``, and ``creates``: whether it makes an account,
    which only a user without one can, or changes the address of one. It also
    needs an address that no other account holds at that moment, so its
    outcome depends on earlier outcomes. All claims are first taken to apply;
    each pass then works out who held what from the last outcomes. The first
    claim is right after one pass, and every pass settles those whose earlier
    claims are settled, so the passes end with the one consistent answer;
    their number follows the longest chain of claims that hinge on each other,
    not the number of claims.
    """
    checkpoint_dir(claims.sparkSession)
    original = accounts.select(F.col("id").alias("user_id"), F.lower("email").alias("_original"),
                               F.lit(True).alias("_known"))
    wanted = claims.select("address").distinct()
    start = (original.select(F.col("_original").alias("address")).join(wanted, "address", "left_semi")
             .select("address", F.lit(None).cast(claims.schema["at"].dataType).alias("at"), F.lit(1).alias("_held")).checkpoint())
    outcomes = claims.distinct().join(original, "user_id", "left").withColumn("applied", F.lit(True)).checkpoint()
    of_user = Window.partitionBy("user_id").orderBy("at", "address").rowsBetween(Window.unboundedPreceding, -1)
    # At an equal place, a claim is judged before its own move counts.
    of_address = (Window.partitionBy("address").orderBy(F.asc_nulls_first("at"), F.col("user_id").isNull())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    while True:
        held = outcomes.withColumn("_own", F.coalesce(
            F.last(F.when(F.col("applied"), F.col("address")), ignorenulls=True).over(of_user), "_original"))
        held = held.withColumn("_exists", F.coalesce("_known", F.max("applied").over(of_user), F.lit(False)))
        moves = (held.filter(F.col("applied") & ~F.col("_own").eqNullSafe(F.col("address")))
                 .select("at", F.inline(F.array(
                     F.struct(F.col("address"), F.lit(1).alias("_held")),
                     F.struct(F.col("_own").alias("address"), F.lit(-1).alias("_held"))))))
        timeline = (held.withColumn("_held", F.lit(0)).unionByName(moves, allowMissingColumns=True)
                    .unionByName(start, allowMissingColumns=True))
        own = F.col("_own").eqNullSafe(F.col("address")).cast("int")
        judged = (timeline.withColumn("_free", (F.sum("_held").over(of_address) == own) & (F.col("_exists") != F.col("creates")))
                  .filter(F.col("user_id").isNotNull())
                  .select("at", "user_id", "address", "creates", "_original", "_known", F.col("_free").alias("applied"),
                          (F.col("_free") != F.col("applied")).alias("_changed")).checkpoint())
        outcomes = judged.drop("_changed")
        if judged.filter("_changed").isEmpty():
            return outcomes.select("at", "user_id", "creates", "applied")


def preference_changes(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each request's single change: (seq, user_id, field, value, applied).

    The change is the first non-null field in priority order (an email of
    only spaces counts as null). A flag field carries the old value: exactly
    'true' turns the flag off, anything else on. An email change is refused
    when another account holds the email at that moment, ignoring case; an
    address that its account gave up earlier is free.
    """
    known = requests.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    changes = _single_changes(known)
    emails = changes.filter(F.col("field") == "email").select(
        F.col("seq").alias("at"), "user_id", F.lower("value").alias("address"), F.lit(False).alias("creates"))
    outcomes = _applied_emails(emails, accounts).select(F.col("at").alias("seq"), "user_id", "applied")
    return changes.join(outcomes, ["seq", "user_id"], "left").select(
        "seq", "user_id", "field", "value", F.coalesce("applied", F.lit(True)).alias("applied"))


def _single_changes(requests: DataFrame) -> DataFrame:
    """The one field that each settings request changes, and its new value; requests without any are left out."""
    email = F.when(F.trim(F.col("email")) != "", F.col("email"))
    present = [email.isNotNull()] + [F.col(f).isNotNull() for f, _ in PREFERENCE_FIELDS[1:]]
    field = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for (f, target), is_set in reversed(list(zip(PREFERENCE_FIELDS, present))):
        v = email if f == "email" else F.when(F.col(f) == "true", "false").otherwise("true")
        field = F.when(is_set, F.lit(target)).otherwise(field)
        value = F.when(is_set, v).otherwise(value)
    return requests.select("seq", "requested_at", "user_id", field.alias("field"), value.alias("value")) \
        .filter(F.col("field").isNotNull())


def apply_account_requests(accounts: DataFrame, sign_ins: DataFrame, requests: DataFrame) -> DataFrame:
    """The accounts after all sign-ins and settings requests, each acting on what the earlier ones left.

    Order: ``requested_at``, sign-ins before settings, then ``seq``. A sign-in
    makes an account for a user without one if its address is free; settings
    change an account that exists by then. Besides the account columns each
    row has ``sign_in_seq``, the sign-in that made it.
    """
    at = lambda kind: F.struct("requested_at", F.lit(kind).alias("kind"), "seq").alias("at")
    changes = _single_changes(requests).withColumn("at", at(1))
    claims = sign_ins.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(
        at(0), "user_id", F.lower("email").alias("address"), F.lit(True).alias("creates")).unionByName(
        changes.filter(F.col("field") == "email").select("at", "user_id", F.lower("value").alias("address"),
                                                         F.lit(False).alias("creates")))
    applied = _applied_emails(claims, accounts).filter("applied")
    made = (applied.filter("creates").withColumn("seq", F.col("at.seq")).select("user_id", "seq", "at")
            .join(sign_ins, ["user_id", "seq"])
            .select(F.col("user_id").alias("id"), "email", *[F.lit(True).alias(t) for _, t in PREFERENCE_FIELDS[1:]],
                    F.col("requested_at").alias("created_at"), F.lit("user").alias("user_type"),
                    F.col("seq").alias("sign_in_seq"), F.col("at").alias("_made")))
    whole = accounts.unionByName(made, allowMissingColumns=True)
    emails = changes.filter(F.col("field") == "email").join(applied.filter("not creates").select("at", "user_id"),
                                                            ["at", "user_id"], "left_semi")
    flags = (changes.filter(F.col("field") != "email").join(
        whole.select(F.col("id").alias("user_id"), "_made"), "user_id")
        .filter(F.col("_made").isNull() | (F.col("at") > F.col("_made"))))
    latest = flags.drop("_made").unionByName(emails).groupBy("user_id").pivot("field", [t for _, t in PREFERENCE_FIELDS]).agg(
        F.max_by("value", "at")).withColumnsRenamed({t: f"_new_{t}" for _, t in PREFERENCE_FIELDS})
    new = {t: F.coalesce(F.col(f"_new_{t}").cast(accounts.schema[t].dataType), F.col(t)) for _, t in PREFERENCE_FIELDS}
    return whole.join(latest.withColumnRenamed("user_id", "id"), "id", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in accounts.columns], "sign_in_seq")


def apply_preference_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts after all applied changes; per account and field the greatest ``seq`` wins."""
    latest = (changes.filter("applied").groupBy("user_id")
              .pivot("field", [t for _, t in PREFERENCE_FIELDS])
              .agg(F.max_by("value", "seq")))
    renamed = latest.select(F.col("user_id").alias("id"),
                            *[F.col(t).alias(f"_new_{t}") for _, t in PREFERENCE_FIELDS])
    joined = accounts.join(renamed, "id", "left")
    cols = []
    for _, t in PREFERENCE_FIELDS:
        new = F.col(f"_new_{t}")
        if t != "email":
            new = new.cast("boolean")
        cols.append(F.coalesce(new, F.col(t)).alias(t) if t == "email"
                    else F.when(F.col(f"_new_{t}").isNotNull(), new).otherwise(F.col(t)).alias(t))
    return joined.select("id", *cols, "created_at", "user_type")
