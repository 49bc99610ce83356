"""Change jobs build on each other's tables; made-up requests are compared with a plain replay."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from eventlens import schemas
from eventlens.operators import changes, ingest
from eventlens.plans import jobs
from eventlens.sources.versions import CurrentTables, change_tables, reserve_event_ids

START = datetime(2026, 3, 1, 9)


def _event(id_, owner, start, **more):
    row = dict.fromkeys(schemas.CATALOG_COLUMNS) | dict(id=id_, title=f"t{id_}", start_time=start, source="user",
                                                        source_id=owner, date_added=datetime(2026, 1, 1)) | more
    return tuple(row[c] for c in schemas.CATALOG_COLUMNS)


def _form(seq, at, user, edit_id, title, day, hour="10:00"):
    return (seq, at, user, edit_id, title, day, hour, "11:00", "Room 1", "", "", "", "", "", "")


def _made_up_requests(seed):
    """Few events and users, so that edits follow deletions and times coincide."""
    draw = random.Random(seed)
    events = [(k, draw.choice("ab"), draw.choice([None, START + timedelta(days=draw.randint(-3, 6))]))
              for k in range(1, 9)]
    when = lambda: START + timedelta(days=draw.randint(0, 4), hours=draw.randint(0, 2))
    forms = [_form(k, when(), draw.choice("abc"), draw.choice([None, *range(1, 11)]), draw.choice(["", f"f{k}", f"f{k}"]),
                   str(date(2026, 2, 27) + timedelta(days=draw.randint(0, 9)))) for k in range(60)]
    deletions = [(k, when(), draw.choice("ab"), draw.randint(1, 10)) for k in range(15)]
    return events, forms, deletions


def _replay(events, forms, deletions):
    now = {k: dict(old_id=k, form_seq=None, edit_seq=None, title=f"t{k}", start=start, owner=owner)
           for k, owner, start in events}
    requests = [(f[1], 0, f[0], f) for f in forms] + [(d[1], 1, d[0], d) for d in deletions]
    for at, kind, seq, r in sorted(requests, key=lambda x: x[:3]):
        if kind == 0:
            if not r[4] or date.fromisoformat(r[5]) < at.date():
                continue
            new = dict(title=r[4], start=datetime.fromisoformat(f"{r[5]} {r[6]}"))
            if r[3] is None:
                now["form", seq] = dict(old_id=None, form_seq=seq, edit_seq=None, owner=r[2]) | new
            elif r[3] in now and now[r[3]]["owner"] == r[2]:
                now[r[3]] |= new | dict(edit_seq=seq)
        elif r[3] in now and now[r[3]]["owner"] == r[2] and now[r[3]]["start"] and now[r[3]]["start"] >= at:
            del now[r[3]]
    return Counter((e["old_id"], e["form_seq"], e["edit_seq"], e["title"], e["start"], e["owner"]) for e in now.values())


@pytest.mark.parametrize("seed", range(4))
def test_event_requests_equal_a_replay(spark, seed):
    events, forms, deletions = _made_up_requests(seed)
    catalog = spark.createDataFrame([_event(*e) for e in events], schemas.CATALOG)
    forms_df = spark.createDataFrame(forms, schemas.EVENT_FORMS)
    outcomes = changes.event_request_outcomes(forms_df, spark.createDataFrame(deletions, schemas.DELETION_REQUESTS), catalog)
    assert outcomes.count() == len(forms) + len(deletions)
    got = changes.apply_event_requests(catalog, forms_df, outcomes).select(
        "id", "form_seq", "edit_seq", "title", "start_time", "source_id")
    assert Counter(map(tuple, got.collect())) == _replay(events, forms, deletions)


def _copy(spark, source, folder):
    for name in schemas.TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_change_jobs_keep_each_others_changes(spark, sf001, scratch_dir):
    folder = _copy(spark, sf001, scratch_dir)
    raw = {r.id for r in jobs.Tables(spark, folder).catalog.select("id").collect()}
    # Made-up requests of owners, since few of the given ones are allowed.
    own = jobs.Tables(spark, folder).catalog.filter("source = 'user' and start_time > '2026-03-01'").orderBy("id").take(2)
    t = datetime(2026, 2, 1)
    for name, row in [("event_forms", _form(10 ** 6, t, own[0].source_id, own[0].id, "edited", "2026-04-01")),
                      ("deletion_requests", (10 ** 6, t, own[1].source_id, own[1].id))]:
        spark.createDataFrame([row], schemas.TABLES[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    submitted = jobs.submit_events(spark, folder).count()
    edits = jobs.edit_events(spark, folder).filter("winner").count()
    deleted = {r.event_id for r in jobs.delete_events(spark, folder).filter("outcome = 'deleted'").collect()}
    inserted = jobs.upsert_scraped_events(spark, folder).filter("action = 'inserted'")
    page_ids = {r.id for r in inserted.collect()}
    assert submitted and edits and deleted and page_ids

    now = jobs.current_tables(spark, folder)
    ids = [r.id for r in now.catalog.select("id").collect()]
    assert len(ids) == len(set(ids)) == len(raw) + submitted - len(deleted) + len(page_ids)
    assert page_ids <= set(ids) and not deleted & set(ids)
    assert now.selections.filter(now.selections.event_id.isin(deleted)).isEmpty()
    assert now.catalog.filter("title = 'edited'").count() == 1
    assert min(set(ids) - raw) > max(
        r[0] or 0 for r in jobs.Tables(spark, folder).event_forms.select("edit_id").collect())

    # Every request acts once: a repeated job changes nothing.
    jobs.submit_events(spark, folder)
    jobs.apply_event_requests(spark, folder)
    again = [r.id for r in jobs.current_tables(spark, folder).catalog.select("id").collect()]
    assert sorted(again) == sorted(ids)


def test_submitted_event_can_be_deleted_later(spark, scratch_dir):
    t = datetime(2026, 3, 1)
    tables = {"catalog_events": [_event(1, "a", START)], "event_forms": [_form(1, t, "b", None, "new", "2026-03-05")],
              "selections": [], "recommendations": [], "deletion_requests": [(1, t, "c", 7)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    jobs.apply_event_requests(spark, scratch_dir)
    new = jobs.current_tables(spark, scratch_dir).catalog.filter("title = 'new'").first().id
    assert new == 8  # a request names 7, so no event may get it
    spark.createDataFrame([(2, t, "b", new)], schemas.DELETION_REQUESTS).write.mode("append").parquet(
        f"{scratch_dir}/deletion_requests.parquet")
    jobs.delete_events(spark, scratch_dir)
    assert [r.id for r in jobs.current_tables(spark, scratch_dir).catalog.collect()] == [1]
    assert reserve_event_ids(spark, scratch_dir, 1) > new


def test_a_change_runs_again_when_another_was_published_first(spark, scratch_dir):
    spark.createDataFrame([("u1", "a@x.org", True, True, True, None, "user")], schemas.ACCOUNTS).write.parquet(
        f"{scratch_dir}/accounts.parquet")
    runs = []

    def add(user):
        def change(now: CurrentTables) -> bool:
            runs.append(user)
            if user == "u2" and runs.count("u2") == 1:
                change_tables(spark, scratch_dir, add("u3"))
            new = spark.createDataFrame([(user, f"{user}@x.org", True, True, True, None, "user")], schemas.ACCOUNTS)
            return now.publish({"accounts": now.write("accounts", now.accounts.unionByName(new))})
        return change
    change_tables(spark, scratch_dir, add("u2"))
    assert runs == ["u2", "u3", "u2"]
    assert sorted(r.id for r in CurrentTables(spark, scratch_dir).accounts.collect()) == ["u1", "u2", "u3"]


CONTENT = [n for n, _ in schemas.CATALOG_CONTENT_FIELDS]


def _records(spark, rows):
    """Typed page records of (page_id, key, fetched_at, start, location, reject_reason)."""
    out = []
    for page_id, key, fetched, start, place, reason in rows:
        r = dict.fromkeys(CONTENT) | dict(title=f"p{page_id}", start_time=start, location=place)
        out.append((page_id, key, "https://x", fetched, *[r[c] for c in CONTENT], reason))
    return spark.createDataFrame(out, "page_id long, source_id string, url string, fetched_at timestamp_ntz, " + ", ".join(
        f"{n} {t.simpleString()}" for n, t in schemas.CATALOG_CONTENT_FIELDS) + ", reject_reason string")


def test_ingest_log_equals_a_run_a_day(spark):
    draw = random.Random(5)
    some_time = lambda: draw.choice([None, START + timedelta(days=draw.randint(-6, 8))])
    events = [(k, f"k{draw.randint(0, 4)}", some_time()) for k in range(8)]
    pages = [(k, f"k{draw.randint(0, 6)}", START + timedelta(days=draw.randint(0, 4), hours=draw.randint(0, 3)),
              some_time(), None, draw.choice([None, None, None, "title", "bad_url"])) for k in range(60)]
    held = [[key, start] for _, key, start in events]
    want = {}
    for day in sorted({p[2].date() for p in pages}):
        of_day = [p for p in pages if p[2].date() == day]
        as_of = datetime.combine(day, datetime.min.time())
        recent = {key for key, start in held if start and start >= as_of - timedelta(hours=24)}
        winners = {p[1]: p for p in sorted(of_day, key=lambda p: (p[2], p[0])) if not p[5]}
        updated = inserted = 0
        for key, page in winners.items():
            if key in recent:
                for row in held:
                    if row[0] == key:
                        row[1], updated = page[3], updated + 1
            else:
                held.append([key, page[3]])
                inserted += 1
        want[day] = (len(of_day), inserted, updated, dict(Counter(p[5] for p in of_day if p[5])))
    catalog = spark.createDataFrame([_event(*e) for e in events], schemas.CATALOG)
    got = ingest.ingest_log(catalog, _records(spark, pages)).collect()
    assert {r.run_date: (r.pages, r.inserted, r.updated, r.rejected) for r in got} == want
    assert len(got) == len(want)


def test_ingest_log_keeps_one_row_a_day(spark, sf001, scratch_dir):
    from eventlens.sources.sinks import stored_dir

    folder = _copy(spark, sf001, scratch_dir)
    log = jobs.ingest_log(spark, folder)
    jobs.ingest_log(spark, folder)
    stored = spark.read.parquet(stored_dir(spark, folder, "ingest_log"))
    assert stored.count() == stored.select("run_date").distinct().count() == log.count() > 0


def test_change_notices(spark):
    as_of, later = datetime(2026, 3, 1), datetime(2026, 3, 9)
    before = [_event(1, "a", START, location=" Hall A\t"), _event(2, "b", START, location=None),
              _event(3, "c", START, location="X"), _event(4, "d", datetime(2026, 2, 1)), _event(5, "e", START)]
    after = [_event(1, "a", START, location="hall a"), _event(2, "b", START, location="Y"),
             _event(3, "c", later, location="Z", end_time=later), _event(4, "d", None), _event(5, "e", None)]
    moved = ingest.moved_events(*[spark.createDataFrame(x, schemas.CATALOG) for x in (before, after)], as_of)
    got = {r.event_id: r.changed for r in moved.collect()}
    assert got == {2: ["location"], 3: ["start_time", "end_time", "location"], 5: ["start_time"]}

    click = lambda k, user, event, at, kind: (k, user, event, at, kind, "site", START)
    selections = [click(1, "u1", 2, as_of, "calendar"), click(2, "u1", 2, as_of, "calendar"),
                  click(3, "u2", 2, None, "calendar"), click(4, "u2", 3, START, "calendar"),
                  click(5, "u1", 3, as_of, "link"), click(6, "anonymous", 3, as_of, "calendar"),
                  click(7, "u2", 5, as_of, "calendar"), click(8, "u2", 1, as_of, "calendar")]
    accounts = [(u, f"{u}@x.org", True, True, True, None, "user") for u in ("u1", "u2")]
    notices = ingest.change_notices(moved, spark.createDataFrame(selections, schemas.SELECTIONS),
                                    spark.createDataFrame(accounts, schemas.ACCOUNTS), as_of)
    assert sorted((r.user_id, r.email, r.event_id, r.old_start, r.new_start) for r in notices.collect()) == [
        ("u1", "u1@x.org", 2, START, START), ("u2", "u2@x.org", 5, START, None)]
    assert notices.columns == ["user_id", "email", "event_id", "changed", "old_start", "new_start", "old_end", "new_end",
                               "old_location", "new_location"]


def test_reject_reasons_come_in_order(spark):
    # A made-up page without a title whose start time does not parse.
    page = ('<h3 class="ms-standardheader">Start Time</h3><td class="ms-formbody">soon</td>')
    pages = spark.createDataFrame([(1, "https://x/a/b/c/d.aspx?ID=4", "detail", START, page)], schemas.EVENT_PAGES)
    assert ingest.type_event_records(ingest.extract_event_fields(pages), pages).first().reject_reason == "start_time"


def test_merged_copies_bring_their_log_and_recommendations(spark, scratch_dir):
    day = lambda n: datetime(2026, 1, n)
    page = lambda id_, key, added, **more: _event(id_, key, START, source="scraped", date_added=added, **more)
    # Made-up copies: 3 was added before 1, an undated copy comes first, and user events never merge.
    tables = {
        "catalog_events": [page(1, "k", day(5), location="new"), page(2, "k", day(4), location="old"), page(3, "k", day(3)),
                           page(4, "m", None, location="x"), page(5, "m", day(1)), _event(6, "k", START), _event(7, "k", START)],
        "selections": [(1, "u", 1, START, "calendar", "site", START), (2, "u", 2, START, "calendar", "site", START),
                       (2, "u", 2, START, "calendar", "site", START), (3, "v", 2, START, "link", "site", START),
                       (4, "v", 6, START, "calendar", "site", START), (5, "v", 99, START, "calendar", "site", START)],
        "recommendations": [("u", 1, day(9), "1.0.0"), ("u", 2, day(9), "1.0.0"), ("u", 2, day(16), "1.0.0"),
                            ("u", 6, day(9), "1.0.0")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = {r.id: (r.copies, r.location, r.date_added, r.adds, r.adders) for r in jobs.merge_event_copies(spark, scratch_dir).collect()}
    assert got == {3: (3, "new", day(3), 2, 1), 4: (2, None, None, 0, 0), 6: (1, None, day(1), 1, 1), 7: (1, None, day(1), 0, 0)}

    def state():
        now = jobs.current_tables(spark, scratch_dir)
        return (sorted((r.id, r.location) for r in now.catalog.collect()),
                sorted((r.id, r.event_id) for r in now.selections.collect()),
                sorted((r.event_id, r.date_added) for r in now.recommendations.collect()))
    merged = state()
    assert merged == ([(3, "new"), (4, None), (6, None), (7, None)],
                      [(1, 3), (2, 3), (2, 3), (3, 3), (4, 6), (5, 99)],
                      [(3, day(9)), (3, day(16)), (6, day(9))])
    jobs.merge_event_copies(spark, scratch_dir)
    assert state() == merged

    # A copy that turns up later with an earlier date takes over all that was merged before.
    def insert(now: CurrentTables) -> bool:
        new = spark.createDataFrame([page(8, "k", day(2), location="late")], schemas.CATALOG)
        return now.publish({"catalog_events": now.write("catalog_events", now.catalog.unionByName(new))})
    change_tables(spark, scratch_dir, insert)
    jobs.merge_event_copies(spark, scratch_dir)
    assert state()[1] == [(1, 8), (2, 8), (2, 8), (3, 8), (4, 6), (5, 99)]
