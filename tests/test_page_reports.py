"""Test the page reports against reference results computed from each page's DOM tree."""

from collections import Counter, defaultdict
from fractions import Fraction

from netledger.functions.html import LINK, Selector
from netledger.reports import load_losses, page_content, page_details, page_quality
from netledger.reports.page_content import PageField
from tests.support import plain_pages as plain
from tests.support.plain_pages import (
    first_group,
    has_attribute,
    has_class,
    parsed_pages,
    strip,
)
from tests.support.tables import assert_rows, read_rows, write_tables

BLOCKS = {
    "registry": ["view_fields", "list-exchanges", "list-facilities"],
    "routing": ["prefixes", "prefixes6", "peers", "peers6", "ix", "footer"],
}


def test_visible_text(spark, data_dir):
    expected = []
    for row, page in parsed_pages(data_dir, "pages"):
        text = page.visible_text()
        expected.append(
            (
                row["page_id"],
                *((None, None) if row["html"] is None else (text, len(text.split()))),
            )
        )
    assert_rows(page_content.page_visible_text(spark, data_dir), expected)


def test_link_records(spark, data_dir):
    occurrences_by_key = defaultdict(list)
    for row, page in parsed_pages(data_dir, "pages"):
        host = first_group("://([^/:?#]*)", row["url"])
        for pos, link in enumerate(page.root.first("nav").all("a")):
            href = link.attributes.get("href")
            label = link.text().replace("\n", "").strip()
            url = None if None in (host, href) else f"https://{host}{href}"
            occurrences_by_key[plain.md5_key(url, label)].append(
                (url, label, row["page_id"], pos)
            )
    expected = [
        (key, *occurrences[0], len(occurrences))
        for key, occurrences in occurrences_by_key.items()
    ]
    assert_rows(page_content.page_link_records(spark, data_dir), expected)


def test_field_extraction(spark, data_dir):
    expected = []
    for row, page in parsed_pages(data_dir, "pages"):
        elements = (
            page.root.first("title"),
            page.root.first("h1"),
            page.root.first("div", has_class("ad")),
        )
        footer_words = [*(page.root.first("footer").text() or "").split(), None, None]
        track_id = first_group(r"track\(([0-9]*)", row["html"])
        expected.append(
            (
                row["page_id"],
                *(strip(element.text()) for element in elements),
                footer_words[1],
                track_id,
            )
        )
    assert_rows(page_content.page_field_extraction(spark, data_dir), expected)


def test_field_extraction_accepts_custom_fields(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pages=[(1, None, "<a>x</a><a rel=next> y </a><em>EUR 12</em>")]
    )
    fields = {
        "next": PageField(LINK.with_attribute("rel", "next")),
        "price": PageField(Selector("em"), "([0-9]+)"),
    }
    assert_rows(
        page_content.page_field_extraction(spark, data_dir, fields), [(1, "y", "12")]
    )


def test_profile_fields(spark, data_dir):
    rows_by_key = defaultdict(list)
    for row, page in parsed_pages(data_dir, "registry_pages"):
        for pos, profile_row in enumerate(page.profile_rows()):
            if value := profile_row.first(
                "div", lambda div: "data-edit-name" in div.attributes
            ):
                details = (
                    row["asn"],
                    pos,
                    profile_row.first("div").text().strip(),
                    value.text().strip(),
                )
                rows_by_key[row["page_id"], value.attributes["data-edit-name"]].append(
                    details
                )
    expected = [(*key, *rows[0], len(rows)) for key, rows in rows_by_key.items()]
    assert_rows(page_details.registry_profile_fields(spark, data_dir), expected)


def test_extra_fields(spark, data_dir):
    def has_only_text(div):
        return div.children and all(isinstance(child, str) for child in div.children)

    expected = []
    for row, page in parsed_pages(data_dir, "registry_pages"):
        for pos, (first, _, third) in enumerate(page.list_rows("list-exchanges")):
            flag = third.first("div", has_attribute("data-edit-type", "bool"))
            texts = first.first("div", has_class("asn")).text(), flag.text()
            expected.append(
                (
                    row["page_id"],
                    "public_peering",
                    pos,
                    first.first("a").attributes.get("href"),
                    *texts,
                )
            )
        for pos, (first, _, _) in enumerate(page.list_rows("list-facilities")):
            texts = first.first("div", has_only_text).text(), None
            expected.append(
                (
                    row["page_id"],
                    "private_peering",
                    pos,
                    first.first("a").attributes.get("href"),
                    *texts,
                )
            )
    assert_rows(page_details.registry_extra_fields(spark, data_dir), expected)


def test_table_cells(spark, data_dir):
    expected = [
        (
            row["page_id"],
            block,
            pos,
            [td.text(",").strip() for td in tr.all("td")],
            tr.first("a").attributes.get("href"),
        )
        for row, page in parsed_pages(data_dir, "routing_pages")
        for block in BLOCKS["routing"][:-1]
        for pos, tr in enumerate(page.table_rows(block))
    ]
    assert_rows(page_details.routing_table_cells(spark, data_dir), expected)


def test_quarantine(spark, data_dir, tmp_path):
    expected, expected_stored = [], []
    for site, blocks in BLOCKS.items():
        for row, page in parsed_pages(data_dir, f"{site}_pages"):
            size = len(page.html.encode())
            failure_flags = {
                "http_error": row["http_status"] != 200,
                "empty": not page.html.strip(),
                "oversize": size > 500_000,
                "cut_off": "</html>" not in page.html.lower(),
                "no_block": not any(map(page.block, blocks)),
            }
            verdict = next(filter(failure_flags.get, failure_flags), "ok")
            expected.append(
                (
                    site,
                    row["page_id"],
                    row["asn"],
                    None if row["html"] is None else size,
                    verdict,
                )
            )
            expected_stored.append(
                ("accepted" if verdict == "ok" else "quarantine", verdict, row["html"])
            )
    assert_rows(page_quality.page_quarantine(spark, data_dir, str(tmp_path)), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "judged_pages")).select(
            "shelf", "verdict", "html"
        ),
        expected_stored,
    )


def test_layout_drift(spark, data_dir):
    expected = []
    for site, blocks in BLOCKS.items():
        pages_by_date = defaultdict(list)
        for row, page in parsed_pages(data_dir, f"{site}_pages"):
            if row["http_status"] == 200 and row["html"]:
                pages_by_date[row["fetched_at"].date()].append(page)
        for block in blocks:
            prev_rate = None
            for date, pages in sorted(pages_by_date.items()):
                n_matched = sum(bool(page.block(block)) for page in pages)
                rate = Fraction(n_matched, len(pages))
                comparison = (
                    (None, False)
                    if prev_rate is None
                    else (float(prev_rate), rate < prev_rate * Fraction(9, 10))
                )
                expected.append(
                    (site, block, date, len(pages), n_matched, float(rate), *comparison)
                )
                prev_rate = rate
    assert_rows(page_quality.layout_drift_monitor(spark, data_dir), expected)


def _group_records_by_key(data_dir, dataset):
    groups = defaultdict(list)
    for record in plain.records(data_dir, "registry"):
        if record.dataset == dataset:
            groups[record.asn, record.date, record.key].append(record)
    return groups


def test_key_collisions(spark, data_dir):
    expected = []
    for key, records in _group_records_by_key(data_dir, "private_peering").items():
        variants = Counter(record.cells[:3] for record in records)
        first = records[0]
        if len(variants) > 1:
            n_dropped = len(records) - variants[first.cells[:3]]
            expected.append(
                (
                    *key,
                    len(variants),
                    len(records),
                    first.page_id,
                    first.pos,
                    *first.cells[:3],
                    n_dropped,
                )
            )
    assert expected
    assert_rows(load_losses.key_collision_report(spark, data_dir), expected)


def test_suppressed_speeds(spark, data_dir):
    stored_speeds, expected = {}, []
    for row in sorted(
        read_rows(data_dir, "public_peering"), key=lambda row: row["row_id"]
    ):
        stored_speeds.setdefault(
            (row["asn"], row["snapshot_date"], row["content_key"]),
            (strip(row["speed"]), "stored"),
        )
    for key, records in _group_records_by_key(data_dir, "public_peering").items():
        speed, source = stored_speeds.get(key, (strip(records[0].cells[3]), "page"))
        incoming = [(record, strip(record.cells[3])) for record in records]
        suppressed = [
            (record, new_speed) for record, new_speed in incoming if new_speed != speed
        ]
        expected += [
            (record.page_id, record.pos, *key, speed, new_speed, source)
            for record, new_speed in suppressed
        ]
    assert expected
    assert_rows(load_losses.suppressed_speed_changes(spark, data_dir), expected)
