"""Settings compared by backtest, and recommendations of events nobody added, against plain versions."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from eventlens import schemas
from eventlens.operators import activity, recommend


def test_popular_picks(spark):
    t = datetime(2026, 3, 1)
    adds = [("a", 1), ("b", 1), ("a", 2), ("c", 3), ("b", 4), ("c", 4), ("a", 5)]
    firsts = spark.createDataFrame([(u, e, k, t, "site") for k, (u, e) in enumerate(adds)],
                                   "user_id string, event_id long, id long, date_selected timestamp_ntz, selection_source string")
    copies = spark.createDataFrame([(e, t + timedelta(days=e - 1)) for e in range(1, 7)], "id long, start_time timestamp_ntz")
    users = spark.createDataFrame([("a",), ("c",)], "user_id string")
    # 1 starts at the cutoff itself; 4 has two adds, 2 wins the tie with 3 and 5.
    got = recommend.popular_picks(firsts, copies, users, t, 2)
    assert sorted((r.user_id, r.event_id) for r in got.collect()) == [("a", 4), ("c", 2)]


def test_unadded_events_equal_plain_version(spark):
    draw = random.Random(3)
    as_of = datetime(2026, 3, 1)
    topics = lambda: draw.choice([None, "", " ; ,"] + [draw.choice([", ", ";", " ,"]).join(
        draw.choice([" Law", "law", "HEALTH\t", "Trade", "Asia "]) for _ in range(draw.randint(1, 3))) for _ in range(5)])
    events = []
    for k in range(40):
        row = dict.fromkeys(schemas.CATALOG_COLUMNS) | dict(
            id=k, title=f"t{k}", start_time=as_of + timedelta(days=draw.randint(-5, 5)), policy_topics=topics(),
            academic_areas=topics(), source="user", source_id="s")
        events.append(row)
    adds = [(f"u{draw.randint(0, 5)}", draw.randint(0, 22)) for _ in range(40)] + [("u9", 10 ** 6)]
    selections = [(k, u, e, as_of - timedelta(days=1), "calendar", "site", as_of) for k, (u, e) in enumerate(adds)]
    catalog = spark.createDataFrame([tuple(e[c] for c in schemas.CATALOG_COLUMNS) for e in events], schemas.CATALOG)
    firsts = activity.first_adds(spark.createDataFrame(selections, schemas.SELECTIONS), as_of)

    tags = {e["id"]: {x.strip().lower() for c in ("policy_topics", "academic_areas")
                      for x in (e[c] or "").replace(";", ",").split(",")} - {""} for e in events}
    liked = defaultdict(Counter)
    for user, event in set(adds):
        liked[user].update(tags.get(event, ()))
    fresh = [e for e in events if e["start_time"] > as_of and e["id"] not in {e for _, e in adds}]
    want = set()
    for user, likes in liked.items():
        scored = sorted((-sum(likes[x] for x in tags[e["id"]]), e["start_time"], e["id"]) for e in fresh)
        want |= {(user, k + 1, e, -s) for k, (s, _, e) in enumerate(x for x in scored[:3] if x[0] < 0)}
    got = recommend.recommend_unadded_events(firsts, catalog, as_of, 3)
    assert {tuple(r) for r in got.collect()} == want and want


def test_unadded_events_over_several_blocks(spark, monkeypatch):
    for size, value in (("USERS_PER_BLOCK", 2), ("SETS_PER_BLOCK", 3), ("TAGS_AT_ONCE", 2), ("SCORE_BLOCK_CELLS", 4)):
        monkeypatch.setattr(recommend, size, value)
    test_unadded_events_equal_plain_version(spark)
