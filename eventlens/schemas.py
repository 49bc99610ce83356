"""Declared schemas of the raw tables.

Every table is read with its declared StructType so that a file whose column
types drift fails loudly instead of being coerced. Times are naive wall-clock
values (``TimestampNTZType``); ids of users are strings, ids of events bigints.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 31 content columns of a catalog row: everything except the identity and
# provenance columns (id, source, source_id, date_added).
CATALOG_CONTENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("title", S), ("short_description", S), ("speaker", S), ("sponsor", S),
    ("co_sponsor", S), ("additional_sponsor", S), ("start_time", TS), ("end_time", TS),
    ("event_type", S), ("location", S), ("description", S),
    ("intranet_homepage", B), ("public_site", B), ("in_daily_email", B),
    ("ticketed_event", B), ("ticketed_event_instructions", S),
    ("ad_day_one", D), ("ad_day_two", D), ("contact_name", S), ("contact_email", S),
    ("phone_number", S), ("rsvp_required", B), ("rsvp_date", D), ("rsvp_email_url", S),
    ("existing_website", S), ("policy_topics", S), ("academic_areas", S),
    ("geographic_regions", S), ("degrees_programs", S), ("centers_initiatives", S),
    ("key_terms", S),
]
CATALOG_CONTENT_COLUMNS = [n for n, _ in CATALOG_CONTENT_FIELDS]

CATALOG = _struct(("id", L), *CATALOG_CONTENT_FIELDS,
                  ("source", S), ("source_id", S), ("date_added", TS))
CATALOG_COLUMNS = CATALOG.fieldNames()

EVENT_PAGES = _struct(("page_id", L), ("url", S), ("page_kind", S), ("fetched_at", TS), ("html", S))

ACCOUNTS = _struct(("id", S), ("email", S), ("daily_subscribed", B),
                   ("recommendation_subscribed", B), ("newevents_subscribed", B),
                   ("created_at", TS), ("user_type", S))

SELECTIONS = _struct(("id", L), ("user_id", S), ("event_id", L), ("date_selected", TS),
                     ("selection_type", S), ("selection_source", S), ("received_at", TS))

SEARCH_LOG = _struct(("id", L), ("user_id", S), ("date_searched", TS), ("search", S))

RECOMMENDATIONS = _struct(("user_id", S), ("event_id", L), ("date_added", TS), ("model_version", S))

AB_ASSIGNMENTS = _struct(("user_id", S), ("test_flag", B), ("date_added", TS), ("model_version", S))

EVENT_FORMS = _struct(("seq", L), ("requested_at", TS), ("user_id", S), ("edit_id", L),
                      ("title", S), ("date", S), ("start_time", S), ("end_time", S),
                      ("location", S), ("description", S), ("rsvp_deadline", S),
                      ("rsvp_email_url", S), ("ticketed_event_instructions", S),
                      ("contact_name", S), ("contact_email", S))

DELETION_REQUESTS = _struct(("seq", L), ("requested_at", TS), ("user_id", S), ("event_id", L))

PREFERENCE_REQUESTS = _struct(("seq", L), ("requested_at", TS), ("user_id", S), ("email", S),
                              ("daily_subscription", S), ("newevents_subscription", S),
                              ("recommendation_subscription", S))

SIGN_INS = _struct(("seq", L), ("requested_at", TS), ("user_id", S), ("email", S))

TABLES: dict[str, T.StructType] = {
    "catalog_events": CATALOG,
    "event_pages": EVENT_PAGES,
    "accounts": ACCOUNTS,
    "selections": SELECTIONS,
    "search_log": SEARCH_LOG,
    "recommendations": RECOMMENDATIONS,
    "ab_assignments": AB_ASSIGNMENTS,
    "event_forms": EVENT_FORMS,
    "deletion_requests": DELETION_REQUESTS,
    "preference_requests": PREFERENCE_REQUESTS,
    "sign_ins": SIGN_INS,
}

# Channels a selection may legitimately come through.
SELECTION_SOURCES = ["site", "recommended", "popular", "weekly_email", "newevent_email"]
SELECTION_TYPES = ["link", "calendar"]
ANONYMOUS = "anonymous"
