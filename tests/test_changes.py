"""Change requests on made-up catalog rows and requests, and rerun stability of the page ingest."""

import random
from datetime import datetime

from eventlens import schemas
from eventlens.operators import changes
from eventlens.plans import jobs


def _catalog(spark, rows):
    out = []
    for id_, owner, start in rows:
        r = {c: None for c in schemas.CATALOG_COLUMNS}
        r.update(id=id_, title=f"t{id_}", start_time=start, source="user", source_id=owner,
                 date_added=datetime(2026, 1, 1))
        out.append(tuple(r[c] for c in schemas.CATALOG_COLUMNS))
    return spark.createDataFrame(out, schemas.CATALOG)


def test_deletions_in_order(spark):
    cat = _catalog(spark, [(1, "a", datetime(2026, 3, 10)), (2, "a", datetime(2026, 1, 10)),
                           (3, "b", datetime(2026, 3, 10))])
    t = datetime(2026, 2, 1)
    reqs = spark.createDataFrame([(1, t, "b", 1), (2, t, "a", 1), (3, t, "a", 1), (4, t, "a", 2), (5, t, "a", 9)],
                                 schemas.DELETION_REQUESTS)
    got = {r.seq: r.outcome for r in changes.deletion_outcomes(reqs, cat).collect()}
    assert got == {1: "not_owner", 2: "deleted", 3: "missing", 4: "passed", 5: "missing"}


def test_latest_owned_valid_edit_wins(spark):
    cat = _catalog(spark, [(1, "a", datetime(2026, 3, 10)), (2, "b", datetime(2026, 3, 10))])
    t = datetime(2026, 2, 1)

    def form(seq, user, edit_id, title, date="2026-03-11"):
        return (seq, t, user, edit_id, title, date, "10:00", "11:00", "Room 1", "", "", "", "", "", "")
    forms = spark.createDataFrame([form(1, "a", 1, "first"), form(2, "a", 1, "second"), form(3, "b", 1, "theft"),
                                   form(4, "a", 1, "", "2026-03-12"), form(5, "a", 7, "ghost"),
                                   form(6, "a", 1, "old", "2026-01-01")], schemas.EVENT_FORMS)
    out = changes.edit_outcomes(forms, cat)
    got = {r.seq: (r.outcome, r.winner) for r in out.collect()}
    assert got == {1: ("applied", False), 2: ("applied", True), 3: ("not_owner", False), 4: ("invalid", False),
                   5: ("missing", False), 6: ("invalid", False)}
    edited = {r.id: (r.title, r.start_time, r.source_id) for r in changes.apply_edits(cat, out).collect()}
    assert edited[1] == ("second", datetime(2026, 3, 11, 10, 0), "a")
    assert edited[2] == ("t2", datetime(2026, 3, 10), "b")


def test_page_ingest_rerun_gives_the_same_catalog(spark, sf001):
    first = jobs.ingest_event_pages(spark, sf001)
    current = jobs.current_tables(spark, sf001).catalog
    before = current.count()
    second = jobs.ingest_event_pages(spark, sf001)
    assert first.count() == second.count() > 0
    assert first.drop("id").exceptAll(second.drop("id")).count() == 0
    assert jobs.current_tables(spark, sf001).catalog.count() == before
    assert first.select("id").distinct().count() == first.count()


def test_upsert_without_lookback_updates_every_known_key(spark, sf001):
    from eventlens.operators import ingest
    from eventlens.sources.tables import Tables

    t = Tables(spark, sf001)
    records = ingest.type_event_records(ingest.extract_event_fields(t.event_pages), t.event_pages)
    known = {r.source_id for r in t.catalog.select("source_id").distinct().collect()}
    winners = {r.source_id for r in ingest.page_winners(records).collect()}
    merged = ingest.upsert_scraped_events(t.catalog, records, datetime(2026, 3, 1), 10 ** 6, 0,
                                          lookback_hours=None)
    acts = {(r.source_id, r.action) for r in merged.filter("action != 'kept'").select("source_id", "action")
            .distinct().collect()}
    assert {k for k, a in acts if a == "inserted"} == winners - known
    assert {k for k, a in acts if a == "updated"} == winners & known


def test_upsert_updates_recent_keys_and_reinserts_old_ones(spark):
    from eventlens.operators import ingest

    as_of = datetime(2024, 1, 21, 12, 0, 30)
    cat = _catalog(spark, [(1, "a", datetime(2024, 1, 22)), (2, "b", datetime(2024, 1, 10))])
    content = [n for n, _ in schemas.CATALOG_CONTENT_FIELDS]

    def record(page_id, key, title):
        r = {c: None for c in content}
        r.update(title=title, start_time=datetime(2024, 2, 1))
        return tuple([page_id, key, f"https://x/{key}", as_of] + [r[c] for c in content] + [None])
    records = spark.createDataFrame(
        [record(10, "a", "A2"), record(11, "b", "B2"), record(12, "c", "C1")],
        "page_id long, source_id string, url string, fetched_at timestamp_ntz, " +
        ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.CATALOG_CONTENT_FIELDS) + ", reject_reason string")
    merged = {(r.source_id, r.action, r.title) for r in ingest.upsert_scraped_events(cat, records, as_of, 100, 10).collect()}
    assert merged == {("a", "updated", "A2"), ("b", "kept", "t2"), ("b", "inserted", "B2"), ("c", "inserted", "C1")}
    counts = ingest.ingest_counts(ingest.upsert_scraped_events(cat, records, as_of, 100, 10), records).first()
    assert (counts.inserted, counts.updated_rows, counts.updated_keys, counts.rejected) == (2, 1, 1, 0)


def test_settings_request_changes_one_field(spark):
    acc = spark.createDataFrame([("u1", "old@x.org", True, True, True, None, "user"),
                                 ("u2", "taken@x.org", True, True, True, None, "user")], schemas.ACCOUNTS)
    t = datetime(2026, 1, 1)
    # Made-up requests: u1 sends an email and a flag together, then turns its daily digest off.
    reqs = spark.createDataFrame([(1, t, "u1", "new@x.org", "true", None, None),
                                  (2, t, "u1", None, "true", None, None),
                                  (3, t, "u2", "  ", None, None, "on"),
                                  (4, t, "u1", "TAKEN@x.org", None, None, None)], schemas.PREFERENCE_REQUESTS)
    out = {r.id: r for r in changes.apply_preference_changes(changes.preference_changes(reqs, acc), acc).collect()}
    assert (out["u1"].email, out["u1"].daily_subscribed) == ("new@x.org", False)
    assert (out["u2"].email, out["u2"].recommendation_subscribed) == ("taken@x.org", True)


def _replay_emails(accounts, requests):
    """The rule as written: one request after the other."""
    now = dict(accounts)
    for _, user, email in sorted(requests):
        if user in now and not any(u != user and e.lower() == email.lower() for u, e in now.items()):
            now[user] = email
    return now


def test_email_requests_act_one_after_the_other(spark):
    t = datetime(2026, 1, 1)
    # Made-up accounts and requests: few addresses, so that many requests hinge on earlier ones.
    for seed in range(3):
        rng = random.Random(seed)
        accounts = {f"u{i}": f"a{i}@x.org" for i in range(6)}
        requests = [(seq, f"u{rng.randrange(7)}", rng.choice("aA") + f"{rng.randrange(9)}@x.org")
                    for seq in range(60)]
        acc = spark.createDataFrame([(u, e, True, True, True, None, "user") for u, e in accounts.items()],
                                    schemas.ACCOUNTS)
        reqs = spark.createDataFrame([(s, t, u, e, None, None, None) for s, u, e in requests],
                                     schemas.PREFERENCE_REQUESTS)
        out = changes.apply_preference_changes(changes.preference_changes(reqs, acc), acc)
        assert {r.id: r.email for r in out.collect()} == _replay_emails(accounts, requests)


def _replay_accounts(accounts, sign_ins, requests):
    now = {u: dict(email=e, daily=True, recommended=True, new=True, seq=None) for u, e in accounts.items()}
    free = lambda user, email: not any(u != user and a["email"].lower() == email.lower() for u, a in now.items())
    in_order = sorted([(r[1], 0, r[0], r) for r in sign_ins] + [(r[1], 1, r[0], r) for r in requests], key=lambda x: x[:3])
    for _, kind, seq, r in in_order:
        user, email = r[2], r[3]
        if kind == 0:
            if user not in now and free(user, email):
                now[user] = dict(email=email, daily=True, recommended=True, new=True, seq=seq)
        elif user in now:
            if email is not None and email.strip():
                now[user]["email"] = email if free(user, email) else now[user]["email"]
            else:
                flag = next((k for k, v in zip(("daily", "new", "recommended"), r[4:]) if v is not None), None)
                if flag:
                    now[user][flag] = r[4 + ("daily", "new", "recommended").index(flag)] != "true"
    return {(u, a["email"], a["daily"], a["recommended"], a["new"], a["seq"]) for u, a in now.items()}


def test_account_requests_equal_a_replay(spark):
    # Made-up accounts and requests: few addresses and times, so that many requests hinge on earlier ones.
    for seed in range(3):
        rng = random.Random(seed)
        when = lambda: datetime(2026, 1, 1, rng.randrange(12))
        address = lambda: rng.choice("aA") + f"{rng.randrange(9)}@x.org"
        accounts = {f"u{i}": f"a{i}@x.org" for i in range(4)}
        sign_ins = [(k, when(), f"u{rng.randrange(9)}", address()) for k in range(25)]
        requests = [(k, when(), f"u{rng.randrange(9)}", rng.choice([None, " ", address()]),
                     *[rng.choice([None, None, "true", "false"]) for _ in range(3)]) for k in range(40)]
        acc = spark.createDataFrame([(u, e, True, True, True, None, "user") for u, e in accounts.items()], schemas.ACCOUNTS)
        got = changes.apply_account_requests(acc, spark.createDataFrame(sign_ins, schemas.SIGN_INS),
                                             spark.createDataFrame(requests, schemas.PREFERENCE_REQUESTS))
        assert got.columns == [*schemas.ACCOUNTS.fieldNames(), "sign_in_seq"]
        assert {(r.id, r.email, r.daily_subscribed, r.recommendation_subscribed, r.newevents_subscribed, r.sign_in_seq)
                for r in got.collect()} == _replay_accounts(accounts, sign_ins, requests)
