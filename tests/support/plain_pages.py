"""Pure-Python reference implementation of page extraction and loading, one page at a time using ``html.parser``."""

import datetime
import hashlib
import re
from functools import cache
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from tests.support.tables import read_rows

VOID_TAGS = {"br", "img", "meta", "hr", "input", "link"}
TAGS_CLOSED_BY_START_TAG = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
    "tbody": {"thead", "tbody"},
    "li": {"li"},
}


class Element:
    def __init__(self, tag=None, attributes=(), start=0):
        self.tag, self.start, self.end = tag, start, None
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.children = []

    def __bool__(self):
        return self.tag is not None

    def all(self, tag, predicate=lambda element: True):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (
                    child.tag == tag and bool(predicate(child))
                ) + child.all(tag, predicate)
        return matches

    def first(self, tag, predicate=lambda element: True):
        return nth(self.all(tag, predicate), 0)

    def text(self, line_break=""):
        if self.tag in (None, "br"):
            return self.tag and line_break
        return "".join(
            child if isinstance(child, str) else child.text(line_break)
            for child in self.children
        )


def nth(elements, index):
    return elements[index] if index < len(elements) else Element()


def has_attribute(name, value):
    return lambda element: element.attributes.get(name) == value


def has_class(name):
    return lambda element: name in element.attributes.get("class", "").split()


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html or ""
        self.line_starts = [
            0,
            *accumulate(len(line) + 1 for line in self.html.split("\n")),
        ]
        self.root = Element("document")
        self.stack, self.shown = [self.root], []
        self.feed(self.html)
        self.close()

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def end_innermost(self, tags, end_tag_length=0):
        depths = [
            depth for depth, element in enumerate(self.stack) if element.tag in tags
        ]
        while depths and len(self.stack) > depths[-1]:
            element = self.stack.pop()
            element.end = self.here() + (end_tag_length if element.tag in tags else 0)

    def handle_starttag(self, tag, attrs):
        self.end_innermost(TAGS_CLOSED_BY_START_TAG.get(tag, ()))
        if tag == "tr" and self.stack[-1].tag == "table":
            self.handle_starttag("tbody", [])
        if tag == "body":
            self.shown.clear()
        self.shown.append("" if tag in ("a", "b", "i", "span") else " ")
        element = Element(tag, attrs, self.here())
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_endtag(self, tag):
        self.end_innermost({tag}, len(tag) + 3)
        if tag in ("script", "style"):
            self.shown.pop()
        elif tag not in ("a", "b", "i", "span"):
            self.shown.append(" ")

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            self.stack[-1].children.append(data)
            self.shown.append(data)

    def visible_text(self):
        return " ".join("".join(self.shown).split())

    def block(self, name):
        return self.root.first(
            "div",
            has_class(name) if name == "view_fields" else has_attribute("id", name),
        )

    def profile_rows(self):
        return self.block("view_fields").all(
            "div", has_attribute("class", "row view_row")
        )

    def list_rows(self, block):
        """Yield the first three columns of each row in the block."""
        for row in self.block(block).all("div", has_attribute("class", "row item")):
            columns = row.all(
                "div", lambda div: "col" in div.attributes.get("class", "")
            )
            yield [nth(columns, index) for index in range(3)]

    def table_rows(self, block):
        return self.block(block).first("tbody").all("tr")

    def table_cells(self, block):
        return [
            [nth(row.all("td"), index) for index in range(5)]
            for row in self.table_rows(block)
        ]


def strip(text):
    return text and text.strip()


def one_line(text):
    return text and text.replace("\n", "")


def md5_key(*parts):
    return hashlib.md5("".join(map(str, parts)).encode()).hexdigest()


def first_group(pattern, text):
    match = re.search(pattern, text or "")
    return match and match[1]


def _extract_link(column):
    link = column.first("a")
    return link.text(), (
        "https://registry.example" + link.attributes["href"]
        if "href" in link.attributes
        else None
    )


def registry_records(page):
    def get_profile_field(label, field):
        rows = [row for row in page.profile_rows() if label in row.text()]
        fields = [
            row.first("div", has_attribute("data-edit-name", field)) for row in rows
        ]
        return nth(list(filter(None, fields)), 0).text()

    updated = get_profile_field("Last Updated", "updated")
    counts = get_profile_field("IPv4 Prefixes", "info_prefixes4"), get_profile_field(
        "IPv6 Prefixes", "info_prefixes6"
    )
    records = {
        "registry_counts": [(*counts, updated and updated.partition("T")[0])]
        * bool(page.block("view_fields"))
    }
    for link_col, address_col, speed_col in page.list_rows("list-exchanges"):
        name, url = _extract_link(link_col)
        addresses = [
            address_col.first("div", has_attribute("data-edit-name", field)).text()
            for field in ("ipaddr4", "ipaddr6")
        ]
        cells = name, *addresses, speed_col.first("div", has_class("speed")).text(), url
        records.setdefault("public_peering", []).append(tuple(map(one_line, cells)))
    for link_col, location_col, _ in page.list_rows("list-facilities"):
        name, url = _extract_link(link_col)
        location = [
            location_col.first("div", has_class(part)).text()
            for part in ("country", "city")
        ]
        records.setdefault("private_peering", []).append((name, *location, url))
    return records


def _parse_footer_date(page):
    try:
        _, day, month, year, *_ = (page.block("footer").text() or "").split()
        return str(
            datetime.datetime.strptime(f"{year}-{month}-{day}", "%Y-%b-%d").date()
        )
    except ValueError:
        return None


def routing_records(page):
    def extract_addresses(cell):
        cell_html = re.sub(
            '<td class="font-small">|</td>', "", page.html[cell.start : cell.end]
        )
        return re.sub("<br/?>", ",", cell_html) if cell else None

    records = {}
    for version, suffix in ((4, ""), (6, "6")):
        records[f"prefix_v{version}"] = [
            (cells[0].first("a").text(), strip(cells[1].text()))
            for cells in page.table_cells("prefixes" + suffix)
        ]
        records[f"peer_v{version}"] = [
            tuple(
                strip(element.text())
                for element in (cells[1], cells[2], cells[3].first("a"))
            )
            for cells in page.table_cells("peers" + suffix)
        ]
    exchanges = [
        (
            name.first("a").text(),
            country.text(),
            city.text(),
            extract_addresses(ipv4),
            extract_addresses(ipv6),
        )
        for name, country, city, ipv4, ipv6 in page.table_cells("ix")
    ]
    records["exchange_presence"] = [
        tuple(strip(one_line(cell)) for cell in cells) for cells in exchanges
    ]
    counts = [
        first_group(
            rf"Prefixes Originated \(v{version}\): ([0-9]*)", page.visible_text()
        )
        for version in (4, 6)
    ]
    records["routing_counts"] = [
        cells
        for cells in [(*counts, _parse_footer_date(page))]
        if cells != (None, None, None)
    ]
    return records


class Record(NamedTuple):
    dataset: str
    asn: str
    date: datetime.date
    key: str
    page_id: int
    pos: int
    cells: tuple

    @property
    def identity(self):
        return self[:4]


@cache
def parsed_pages(data_dir, table):
    rows = sorted(read_rows(data_dir, table), key=lambda row: row["page_id"])
    return [(row, Page(row["html"])) for row in rows]


@cache
def records(data_dir, site):
    """Return all records extracted from a site, in page order."""
    site_records = []
    for row, page in parsed_pages(data_dir, f"{site}_pages"):
        date = row["fetched_at"].date()
        for dataset, rows in (
            registry_records if site == "registry" else routing_records
        )(page).items():
            for pos, cells in enumerate(rows):
                key = md5_key(date, *(cells[:3] if site == "registry" else cells))
                site_records.append(
                    Record(dataset, row["asn"], date, key, row["page_id"], pos, cells)
                )
    return site_records


@cache
def stored_identities(data_dir):
    dataset_names = {
        "prefix_counts": "{site}_counts",
        "public_peering": "public_peering",
        "private_peering": "private_peering",
        "prefixes": "prefix_v{ip_version}",
        "peers": "peer_v{ip_version}",
        "exchange_presence": "exchange_presence",
    }
    return [
        (name.format(**row), row["asn"], row["snapshot_date"], row["content_key"])
        for table, name in dataset_names.items()
        for row in read_rows(data_dir, table)
    ]


def inserted(data_dir, site):
    """Yield the records that row-by-row inserts would add to a table with a unique key constraint."""
    seen = set(stored_identities(data_dir))
    for record in records(data_dir, site):
        if record.identity not in seen:
            seen.add(record.identity)
            yield record
