"""How many users will have added an event by the time it starts.

Adds come slowly at first and quickly in an event's last days, and a few events
draw most of them. So two things are learned from events that have started:
how many visitors and adders an average event gains on each day before its
start, and how much an event's visitors so far say about what is still to come.
"""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timefmt import ts_lit
from eventlens.operators.activity import is_add
from eventlens.schemas import ANONYMOUS

DAY = 86_400_000_000        # microseconds
MAX_LEAD = 60               # days before the start that are told apart; earlier ones count as the first of them
# The settings tried on past events: the weight of an average event's visitors, and the share of the mean that is
# forecast (a few very popular events lift the mean above what most events gain).
PRIOR_WEIGHTS = (0.1, 0.3, 1.0, 3.0, 10.0)
SHARES = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / DAY


def arrivals_by_day(selections: DataFrame, catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Per event, users who first visited and who first added it on each day: ``(event_id, back, lead, visitors, adders)``.

    ``back`` counts whole days before ``as_of`` and ``lead`` those before the
    event's start (negative after it). Only selections dated at or before
    ``as_of`` are read. Repeated selections change nothing.
    """
    known = selections.filter((F.col("date_selected") <= ts_lit(as_of)) & (F.col("user_id") != ANONYMOUS))
    firsts = known.groupBy("event_id", "user_id").agg(
        F.min("date_selected").alias("visit"), F.min(F.when(is_add(), F.col("date_selected"))).alias("add"))
    first = lambda at, visitors, adders: F.struct(F.col(at).alias("at"), F.lit(visitors).alias("visitors"),
                                                  F.lit(adders).alias("adders"))
    arrivals = (firsts.select("event_id", F.inline(F.array(first("visit", 1, 0), first("add", 0, 1))))
                .filter("at is not null"))
    starts = catalog.filter("start_time is not null").select(F.col("id").alias("event_id"), "start_time")
    return (arrivals.join(starts, "event_id")
            .groupBy("event_id", F.floor(_days(F.col("at"), ts_lit(as_of))).alias("back"),
                     F.floor(_days(F.col("at"), F.col("start_time"))).alias("lead"))
            .agg(F.sum("visitors").alias("visitors"), F.sum("adders").alias("adders")))


def _gains(arrivals: DataFrame, past: DataFrame) -> tuple[list[float], list[float]]:
    """Visitors and adders that an average event gains within its last 0, 1, 2, ... days."""
    lead = F.least(F.col("lead"), F.lit(MAX_LEAD))
    gained = {r.lead: r for r in arrivals.filter("lead >= 0").join(past, "event_id", "left_semi")
              .groupBy(lead.alias("lead")).agg(F.sum("visitors").alias("v"), F.sum("adders").alias("a")).collect()}
    age = F.greatest(F.lit(0), F.least(F.floor("age"), F.lit(MAX_LEAD)))
    listed = {r.age: r.n for r in past.groupBy(age.alias("age")).agg(F.count(F.lit(1)).alias("n")).collect()}
    visitors, adders = [0.0], [0.0]
    for day in range(MAX_LEAD + 1):
        events = sum(n for a, n in listed.items() if a >= day)   # that were in the catalog so long before their start
        of = lambda kind: gained[day][kind] / events if day in gained and events else 0.0
        visitors.append(visitors[-1] + of("v"))
        adders.append(adders[-1] + of("a"))
    return visitors, adders


def _within(gains: list[float], days: Column) -> Column:
    """The gain within so many days before the start, read off between whole days."""
    table = F.array(*[F.lit(g) for g in gains])
    days = F.greatest(F.lit(0.0), F.least(days, F.lit(float(len(gains) - 1))))
    low = F.least(F.floor(days), F.lit(len(gains) - 2)).cast("int")
    below, above = F.get(table, low), F.get(table, low + 1)
    return below + (above - below) * (days - low)


def forecast_event_adds(catalog: DataFrame, arrivals: DataFrame, as_of: datetime, days: int = 14) -> DataFrame:
    """Adders so far and expected by the start, for the events of the next ``days`` days.

    ``arrivals`` is :func:`arrivals_by_day`, stored, since it is read three
    times. Each event that has started is looked back at once, from the last
    multiple of ``days`` days ago that precedes its start: the settings that
    forecast those events best are used. An event without visitors gets a
    share of the average; without any past event, nothing is expected.
    """
    ahead = _days(ts_lit(as_of), F.col("start_time"))
    listed = (catalog.filter((F.col("start_time") <= ts_lit(as_of) + F.make_dt_interval(days=F.lit(days))) &
                             (F.col("date_added") <= ts_lit(as_of)))
              .select(F.col("id").alias("event_id"), "start_time", ahead.alias("ahead"),
                      _days(F.col("date_added"), F.col("start_time")).alias("age")))
    past = listed.filter("ahead <= 0")
    visitor_gains, adder_gains = _gains(arrivals, past)

    # Days from the look-back to as_of: 0 for events to come.
    seen_from = F.when(F.col("ahead") > 0, 0).otherwise((F.floor(-F.col("ahead") / days) + 1) * days)
    events = (listed.withColumn("seen_from", seen_from).withColumn("left", F.col("ahead") + F.col("seen_from"))
              .filter("age >= left"))
    before = F.col("back") >= F.col("seen_from")
    total = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("bigint")
    seen = (events.join(arrivals, "event_id", "left").groupBy("event_id", "start_time", "ahead", "age", "left").agg(
        total("visitors", before).alias("visitors"), total("adders", before).alias("adders_so_far"),
        total("adders", ~before & (F.col("lead") >= 0)).alias("more")))
    to_come = _within(adder_gains, F.col("left"))
    usual = _within(visitor_gains, F.col("age")) - _within(visitor_gains, F.col("left"))
    seen = seen.select("*", to_come.alias("to_come"), usual.alias("usual"))

    def expected(weight: float, share: float) -> Column:
        return share * F.col("to_come") * (weight + F.col("visitors")) / (weight + F.col("usual"))
    tried = list(product(PRIOR_WEIGHTS, SHARES))
    errors = seen.filter("ahead <= 0").agg(*[F.sum(F.abs(F.col("more") - expected(*s))) for s in tried]).first()
    best = min(range(len(tried)), key=lambda i: errors[i] or 0.0)
    return seen.filter("ahead > 0").select("event_id", "start_time", "adders_so_far",
                                           (F.col("adders_so_far") + expected(*tried[best])).alias("expected_adders"))
