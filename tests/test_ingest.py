"""Page parsing, keys and typing of crawled pages, with pages made up for the tests."""

from datetime import datetime

import pandas as pd
import pytest

from eventlens import schemas
from eventlens.functions.html import detail_fields, fields_of_batches, links_of_batches, listing_links
from eventlens.operators import ingest
from eventlens.sources.tables import SchemaMismatch, table_profile, validate_schema

# Made-up listing page: links outside the container and in a second container with the same id are ignored.
LISTING = (
    '<div id="nav"><a href="http://x/outside">o</a></div>'
    '<div id="WebPartWPQ7"><div><a href="https://a.example.edu/dept/events/L/E/D.aspx?ID=1&amp;x=1">a</a>'
    '<a name="no-href">b</a></div><table><tr><td><a href="https://a.example.edu/dept/events/L/E/D.aspx?ID=2">c</a>'
    '</td></tr></table></div>'
    '<div id="WebPartWPQ7"><a href="http://x/second">d</a></div>')

# Made-up detail page with an unclosed value cell, a repeated label and a cell with two class tokens.
DETAIL = (
    '<table><tr><td class="ms-formlabel"><h3 class="ms-standardheader"><nobr>Title</nobr></h3></td>'
    '<td class="ms-formbody">\n\t\tTalk &amp; Tea\xa0\n\t</td></tr>'
    '<tr><td class="ms-formlabel"><h3 class="ms-standardheader">Start Time</h3></td>'
    '<td class="ms-formbody ms-vb">3/5/2026 1:05 PM<tr><tr>'
    '<td class="ms-formlabel"><h3 class="ms-standardheader">Public Site</h3></td><td class="ms-formbody">Yes</td></tr>'
    '<tr><td class="ms-formlabel"><h3 class="ms-standardheader">Title</h3></td><td class="ms-formbody">Again</td></tr>'
    '<tr><td class="ms-formlabel"><h3 class="ms-standardheader">Co-Sponsors (if any)</h3></td></tr></table>')


def test_listing_links_first_container_only():
    assert listing_links(LISTING) == ["https://a.example.edu/dept/events/L/E/D.aspx?ID=1&x=1",
                                      "https://a.example.edu/dept/events/L/E/D.aspx?ID=2"]
    assert listing_links("<div id='webpartwpq7'><a href='x'>y</a></div>") == []


def test_detail_fields_pair_and_close_cells():
    labels, values = detail_fields(DETAIL)
    assert labels == ["Title", "Start Time", "Public Site", "Title", "Co-Sponsors (if any)"]
    assert values == ["\n\t\tTalk & Tea\xa0\n\t", "3/5/2026 1:05 PM", "Yes", "Again"]


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENT_PAGES)


def test_keys_and_typed_records(spark):
    t = datetime(2026, 2, 1)
    pages = _pages(spark, [
        (1, "https://list.example.edu/a/b/AllItems.aspx?Page=1", "listing", t, LISTING),
        (2, "https://a.example.edu/dept/events/L/E/D.aspx?ID=2", "detail", t, DETAIL),
        (3, "https://a.example.edu/short", "detail", t, DETAIL),
        (4, "https://a.example.edu/dept/events/L/E/D.aspx?ID=4", "detail", t, "<h1>Item not found</h1>"),
    ])
    links = ingest.extract_listing_links(pages)
    keys = {r.source_id: (r.url, r.n_links) for r in ingest.key_event_links(links, pages).collect()}
    assert keys == {"dept-events-1&x": ("https://a.example.edu/dept/events/L/E/D.aspx?ID=1&x=1", 1),
                    "dept-events-2": ("https://a.example.edu/dept/events/L/E/D.aspx?ID=2", 1)}
    fields = {(r.page_id, r.label): r.value for r in ingest.extract_event_fields(pages).collect()}
    assert fields[(2, "title")] == "Again"
    assert fields[(2, "start_time")] == "3/5/2026 1:05 PM"
    assert (2, "cosponsors") not in fields
    recs = {r.page_id: r for r in ingest.type_event_records(ingest.extract_event_fields(pages), pages).collect()}
    assert recs[2].reject_reason is None and recs[2].source_id == "dept-events-2"
    assert recs[2].start_time == datetime(2026, 3, 5, 13, 5)
    assert recs[2].public_site is True and recs[2].in_daily_email is False
    assert recs[3].reject_reason == "bad_url"
    assert recs[4].reject_reason == "title"


def test_fields_are_shuffled_once_and_copies_of_a_page_share_them(spark):
    # Made-up pages: two that have one id but other fields, one without text and one without a known label.
    page = lambda *pairs: "<table>" + "".join(
        f'<tr><td><h3 class="ms-standardheader">{label}</h3></td><td class="ms-formbody">{value}</td></tr>'
        for label, value in pairs) + "</table>"
    t, url = datetime(2026, 2, 1), "https://a.example.edu/dept/events/L/E/D.aspx?ID=1"
    pages = _pages(spark, [
        (1, url, "detail", t, page(("Title", "early"), ("Location", "Hall"))),
        (1, url, "detail", t, page(("Location", "Room"), ("Title", "late"), ("Description", ""))),
        (2, url, "detail", t, None),
        (3, url, "detail", t, page(("Colour", "red"))),
    ])
    records = ingest.type_event_records(ingest.extract_event_fields(pages), pages)
    got = sorted((r.page_id, r.title, r.location, r.description, r.public_site, r.reject_reason)
                 for r in records.collect())
    assert got == [(1, "late", "Hall", None, False, None)] * 2 + [(k, None, None, None, False, "title") for k in (2, 3)]
    plan = ingest.type_event_records(ingest.extract_event_fields(pages), pages)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning(page_id") == 2  # the fields, and the pages' own columns


def test_nested_tables_stay_in_their_cell_and_labels_end_with_theirs():
    # Made-up page: a table inside a value cell, and a label element that is never closed.
    page = ('<table><tr><td><h3 class="ms-standardheader">One</td><td class="ms-formbody">a<table><tr><td>b</td></tr>'
            '</table>c</td></tr><tr><td><h3 class="ms-standardheader">Two</h3></td><td class="ms-formbody">d</td></tr>'
            '</table>')
    assert detail_fields(page) == (["One", "Two"], ["abc", "d"])


def test_a_file_with_another_column_type_fails_the_load(spark, scratch_dir):
    path = f"{scratch_dir}/sign_ins.parquet"
    good = spark.createDataFrame([(1, datetime(2026, 1, 1), "u1", "a@x.org")], schemas.SIGN_INS)
    good.write.parquet(path)
    assert table_profile(validate_schema(spark, scratch_dir, "sign_ins"), "sign_ins").first().n_rows == 1
    good.withColumn("seq", good.seq.cast("int")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        validate_schema(spark, scratch_dir, "sign_ins")


def test_large_batches_of_pages_are_parsed_in_parts():
    pages = pd.DataFrame({"page_id": range(1200), "html": [
        f'<table><tr><td><h3 class="ms-standardheader">Title</h3></td><td class="ms-formbody">t{k}</td></tr></table>'
        for k in range(1200)]})
    parts = list(fields_of_batches([pages]))
    assert [len(p) for p in parts] == [500, 500, 200]
    rows = pd.concat(parts)
    assert rows["page_id"].tolist() == list(range(1200))
    assert rows["values"].tolist() == [[f"t{k}"] for k in range(1200)]
    assert sum(len(p) for p in links_of_batches([pages])) == 0
