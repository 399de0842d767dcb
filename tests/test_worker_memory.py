"""Workers give back the memory of the batches that they have finished. The pages are made up for the tests."""

import mmap
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from netledger.functions import html_tidy
from netledger.operators.loading import deduplicate_within_batches
from netledger.plans import jobs
from netledger.reports.page_content import page_link_records
from netledger.streaming.bounded_dedup import stream_bounded_dedup
from tests.support.columns import settings
from tests.support.odd_rows import (
    facility,
    landed,
    build_registry_page,
    build_table_block,
)
from tests.support.tables import assert_rows, write_tables

PAGE_IDS = range(60)


@pytest.fixture
def many_batches(spark, tmp_path, monkeypatch):
    """Write page tables and simulate 50 MB of heap fragmentation per batch, failing any worker that retains half."""
    original_tidy_portions = html_tidy._tidy_portions
    retained_blocks = []
    rss_peaks = []

    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def tidy_and_fragment_heap(pages, kept_block):
        if rss_peaks and get_rss_bytes() > rss_peaks[-1] - 25_000_000:
            raise MemoryError("The memory of the last batch is still held.")
        yield from original_tidy_portions(pages, kept_block)
        blocks = [b"x" * 50_000 for _ in range(1001)]
        retained_blocks.extend(blocks[::100])
        rss_peaks.append(get_rss_bytes())

    monkeypatch.setattr(html_tidy, "_tidy_portions", tidy_and_fragment_heap)
    routing_html = "Prefixes Originated (v4): 1" + build_table_block(
        "prefixes", "<tr><td><a>192.0.2.0/24</a><td>Net"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        yield write_tables(
            tmp_path,
            registry_pages=[
                landed(n, build_registry_page(facilities=facility()), asn=f"AS{n}")
                for n in PAGE_IDS
            ],
            routing_pages=[landed(n, routing_html, asn=f"AS{n}") for n in PAGE_IDS],
            pages=[(n, "https://site.example/", f"<nav><a>{n}</a>") for n in PAGE_IDS],
        )


def test_facility_load_releases_memory(spark, many_batches):
    inserted_df = jobs.private_peering_load(spark, many_batches).select(
        "page_id", "facility"
    )
    assert_rows(inserted_df, [(n, "Hall") for n in PAGE_IDS])


def test_routing_job_releases_memory(spark, many_batches):
    audit_df = jobs.routing_snapshot_job(spark, many_batches).select(
        "dataset", "n_inserted"
    )
    assert_rows(
        audit_df,
        [(dataset, len(PAGE_IDS)) for dataset in ("prefix_v4", "routing_counts")],
    )


def test_routing_counts_load_releases_memory(spark, many_batches):
    inserted_df = jobs.routing_counts_load(spark, many_batches).select(
        "page_id", "ipv4_prefixes"
    )
    assert_rows(inserted_df, [(n, "1") for n in PAGE_IDS])


def test_page_stream_releases_memory(spark, many_batches):
    emitted_df = stream_bounded_dedup(spark, many_batches).select("asn", "prefix")
    assert_rows(emitted_df, [(f"AS{n}", "192.0.2.0/24") for n in PAGE_IDS])


def test_new_worker_deduplicates_without_importing_pandas():
    deduplicate = deduplicate_within_batches(
        SimpleNamespace(schema=None, mapInArrow=lambda func, schema: func)
    )
    batch = pa.record_batch(
        {"text": ["", None, "", None, "", None], "number": [0, 0, None, None, 0, None]}
    )
    worker_script = (
        "import pickle, sys; function, batches = pickle.load(sys.stdin.buffer); "
        "print([row for batch in function(batches) for row in batch.to_pylist()], 'pandas' in sys.modules)"
    )
    serialized_task = cloudpickle.dumps((deduplicate, [batch[:0], batch]))
    stdout = subprocess.check_output(
        [sys.executable, "-P", "-c", worker_script], input=serialized_task
    )
    assert stdout.decode().strip() == f"{batch[:4].to_pylist()} False"


def test_link_extraction_releases_memory(spark, many_batches):
    links_df = page_link_records(spark, many_batches).select("page_id", "label")
    assert_rows(links_df, [(n, str(n)) for n in PAGE_IDS])
