"""Reading stored web pages: links of listing pages and label/value cells of detail pages.

These run inside Python workers (``mapInPandas``) over Arrow batches of
pages; each page is parsed once with the standard library's ``html.parser``
(tolerant of unclosed tags), and only the extracted strings go back to the
JVM, where Spark does all cleaning, typing and joining.

Entities are decoded by the parser, in text and in attribute values.
Table cells follow HTML's implicit closing: a cell also ends where the next
cell or row of its table starts, or where its row or table ends.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd

# Listing pages keep their event links inside the first div with this id.
LINK_CONTAINER_ID = "WebPartWPQ7"
# Detail pages: labels are h3 elements with this class token, values td elements with this one.
LABEL_CLASS = "ms-standardheader"
VALUE_CLASS = "ms-formbody"

# Tags that end the open cell of their table, whether they start or end an element.
_CELL_ENDS = {"td", "th", "tr", "tbody", "thead", "tfoot"}


def _attr(attrs: list[tuple[str, str | None]], name: str) -> str | None:
    """The first value of an attribute, as a browser reads it."""
    for k, v in attrs:
        if k == name:
            return v
    return None


def _has_class(attrs: list[tuple[str, str | None]], token: str) -> bool:
    return token in (_attr(attrs, "class") or "").split()


class _LinkParser(HTMLParser):
    def __init__(self, container_id: str):
        super().__init__(convert_charrefs=True)
        self.container_id = container_id
        self.depth = 0          # open divs inside the container; 0 = outside
        self.done = False
        self.links: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.depth == 0:
            if tag == "div" and _attr(attrs, "id") == self.container_id:
                self.depth = 1
            return
        if tag == "div":
            self.depth += 1
        elif tag == "a":
            href = _attr(attrs, "href")
            if href is not None:
                self.links.append(href)

    def handle_startendtag(self, tag, attrs):
        if tag == "div":
            if self.depth == 0 and not self.done and _attr(attrs, "id") == self.container_id:
                self.done = True
            return
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.depth and tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.done = True


def listing_links(html: str | None, container_id: str = LINK_CONTAINER_ID) -> list[str]:
    """Hrefs of every anchor inside the first div with the given id, in document order."""
    if not html:
        return []
    p = _LinkParser(container_id)
    p.feed(html)
    p.close()
    return p.links


class _FieldParser(HTMLParser):
    """Collects the texts of label elements and value cells.

    A cell knows how many tables were open where it began: tags of a table
    nested inside it do not end it, and its text includes the nested one's.
    """

    def __init__(self, label_class: str, value_class: str):
        super().__init__(convert_charrefs=True)
        self.label_class = label_class
        self.value_class = value_class
        self.labels: list[list[str]] = []
        self.values: list[list[str]] = []
        self._tables = 0                                  # open tables
        self._cells: list[tuple[int, list[str]]] = []     # open value cells: tables around them, text
        self._label: tuple[int, list[str]] | None = None  # the open label: tables around it, text
        self._headings = 0                                # open h3 elements of the label

    def _end_cells(self):
        """The current table's cell ends, and with it whatever it holds."""
        self._cells = [c for c in self._cells if c[0] < self._tables]
        if self._label and self._label[0] >= self._tables:
            self._label = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._tables += 1
        elif tag in _CELL_ENDS:
            self._end_cells()
        if tag == "td" and _has_class(attrs, self.value_class):
            self.values.append([])
            self._cells.append((self._tables, self.values[-1]))
        elif tag == "h3" and self._label:
            self._headings += 1
        elif tag == "h3" and _has_class(attrs, self.label_class):
            self.labels.append([])
            self._label = (self._tables, self.labels[-1])
            self._headings = 1

    def handle_endtag(self, tag):
        if tag == "table" or tag in _CELL_ENDS:
            self._end_cells()
        if tag == "table":
            self._tables = max(0, self._tables - 1)
        elif tag == "h3" and self._label:
            self._headings -= 1
            if self._headings == 0:
                self._label = None

    def handle_data(self, data):
        if self._label:
            self._label[1].append(data)
        for _, text in self._cells:
            text.append(data)


def detail_fields(html: str | None, label_class: str = LABEL_CLASS,
                  value_class: str = VALUE_CLASS) -> tuple[list[str], list[str]]:
    """(labels, values): the text of every label element and every value cell, in order."""
    if not html:
        return [], []
    p = _FieldParser(label_class, value_class)
    p.feed(html)
    p.close()
    return ["".join(t) for t in p.labels], ["".join(t) for t in p.values]


# Pages whose links or fields a parser holds at once, however many come in one batch.
PAGES_AT_ONCE = 500


def _few_pages(batches):
    for pdf in batches:
        for first in range(0, len(pdf), PAGES_AT_ONCE):
            yield pdf.iloc[first:first + PAGES_AT_ONCE]


def links_of_batches(batches, container_id: str = LINK_CONTAINER_ID):
    """``mapInPandas`` body: (page_id, html) batches → (page_id, pos, url) rows."""
    for pdf in _few_pages(batches):
        ids, pos, urls = [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, url in enumerate(listing_links(html, container_id)):
                ids.append(page_id)
                pos.append(i)
                urls.append(url)
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"), "pos": pd.Series(pos, dtype="int32"),
                            "url": pd.Series(urls, dtype="object")})


def fields_of_batches(batches, label_class: str = LABEL_CLASS, value_class: str = VALUE_CLASS):
    """``mapInPandas`` body: (page_id, html) batches → (page_id, labels, values) rows."""
    for pdf in _few_pages(batches):
        labels, values = [], []
        for html in pdf["html"]:
            lab, val = detail_fields(html, label_class, value_class)
            labels.append(lab)
            values.append(val)
        yield pd.DataFrame({"page_id": pdf["page_id"].astype("int64"), "labels": labels, "values": values})
