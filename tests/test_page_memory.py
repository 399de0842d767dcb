"""What a worker holds while it parses does not grow with the number of pages. The pages are made up for the tests."""

import pytest

from netledger.functions import html_tidy
from netledger.maintenance.rebuild import history_rebuild
from netledger.models.selectors import selector_relearning
from netledger.operators.pages import tidy_pages
from netledger.plans import jobs
from netledger.reports.page_content import page_link_records
from netledger.reports.page_quality import judge_pages
from netledger.sources.tables import read_site_pages
from netledger.streaming.bounded_dedup import stream_bounded_dedup
from tests.support.odd_rows import (
    facility,
    landed,
    build_registry_page,
    build_table_block,
)
from tests.support.tables import assert_rows, day, write_tables

PAGE_IDS = range(600)
BATCH_SIZE = 1000


@pytest.fixture
def many_pages(tmp_path, monkeypatch):
    """Write pages that each have a unique token, and make workers fail if retained tokens exceed the batch size."""
    original_tidy = html_tidy._tidy

    def tidy_with_memory_limit(html, start):
        if sum(map(len, start)) > BATCH_SIZE:
            raise MemoryError("The tokens of earlier portions are still held.")
        return original_tidy(html, start)

    def add_token(page_id, html):
        return f"<!-- {page_id:0400} -->{html}"

    monkeypatch.setattr(html_tidy, "_tidy", tidy_with_memory_limit)
    monkeypatch.setitem(vars(html_tidy), "PORTION_CHARACTERS", BATCH_SIZE)
    registry_html = build_registry_page(facilities=facility())
    prefixes_html = build_table_block("prefixes", "<tr><td><a>192.0.2.0/24</a><td>Net")
    routing_html = (
        f"<html><body>Prefixes Originated (v4): 1{prefixes_html}</body></html>"
    )
    return write_tables(
        tmp_path,
        registry_pages=[
            landed(n, add_token(n, registry_html), asn=f"AS{n}") for n in PAGE_IDS
        ],
        routing_pages=[
            landed(n, add_token(n, routing_html), asn=f"AS{n}") for n in PAGE_IDS
        ],
        pages=[
            (
                n,
                "https://site.example/",
                add_token(n, f"<nav><a>é{n}</a>") if n % 7 else None,
            )
            for n in PAGE_IDS
        ],
        private_peering=[
            (n, f"AS{n}", day(1), "Hall", None, None, None, "key") for n in PAGE_IDS
        ],
    )


@pytest.mark.parametrize("parse", [tidy_pages, judge_pages])
def test_parsing_limits_arrow_batch_size_unless_already_configured(
    spark, tmp_path, parse
):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    pages = read_site_pages(session, write_tables(tmp_path))
    session.conf.unset(conf_key)
    parse(pages)
    assert session.conf.get(conf_key) == "16m"
    session.conf.set(conf_key, "1m")
    parse(pages)
    assert session.conf.get(conf_key) == "1m"


def test_history_rebuild_uses_bounded_memory(spark, many_pages):
    datasets = ("registry_counts", "private_peering", "prefix_v4", "routing_counts")
    expected = [(f"AS{n}", dataset, 1) for n in PAGE_IDS for dataset in datasets]
    assert_rows(
        history_rebuild(spark, many_pages).select("asn", "dataset", "n_added"), expected
    )


def test_selector_relearning_uses_bounded_memory(spark, many_pages):
    selectors = selector_relearning(spark, many_pages).select(
        "field", "n_matched", "n_missed"
    )
    assert_rows(selectors, [("private_peering.facility", len(PAGE_IDS), 0)])


def test_routing_job_uses_bounded_memory(spark, many_pages):
    audit = jobs.routing_snapshot_job(spark, many_pages).select("dataset", "n_inserted")
    assert_rows(
        audit, [(dataset, len(PAGE_IDS)) for dataset in ("prefix_v4", "routing_counts")]
    )


def test_routing_counts_load_uses_bounded_memory(spark, many_pages):
    inserted = jobs.routing_counts_load(spark, many_pages).select(
        "page_id", "ipv4_prefixes"
    )
    assert_rows(inserted, [(n, "1") for n in PAGE_IDS])


def test_private_peering_load_uses_bounded_memory(spark, many_pages):
    inserted = jobs.private_peering_load(spark, many_pages).select(
        "page_id", "facility"
    )
    assert_rows(inserted, [(n, "Hall") for n in PAGE_IDS])


def test_page_stream_parsing_uses_bounded_memory(spark, many_pages):
    emitted = stream_bounded_dedup(spark, many_pages).select("asn", "prefix")
    assert_rows(emitted, [(f"AS{n}", "192.0.2.0/24") for n in PAGE_IDS])


def test_links_keep_their_page_ids_across_batches(spark, many_pages):
    links = page_link_records(spark, many_pages).select("page_id", "label")
    assert_rows(links, [(n, f"é{n}") for n in PAGE_IDS if n % 7])
