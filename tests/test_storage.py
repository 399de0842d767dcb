"""Test interrupted writes, the shared staging directory and whole-file round trips."""

import hashlib
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from netledger import storage
from netledger.graph.components import peer_components
from netledger.graph.hops import peer_hops_from_hub
from netledger.models.segments import network_footprint_clusters
from netledger.plans.datasets import PREFIX_V4
from netledger.plans.load import load_pages
from netledger.plans.restart import TABLES, resume_load
from netledger.plans.warehouse import Warehouse
from netledger.session import run_concurrently
from netledger.sinks.dated_tables import (
    append_by_date,
    append_clustered,
    read_dated_table,
)
from netledger.sinks.text_files import write_text_files
from netledger.sources.html_files import ingest_html_files
from netledger.sources.tables import read_table
from tests.support.odd_rows import BOM, landed, build_table_block
from tests.support.tables import assert_rows, at, day, write_tables


def test_staging_uses_configured_directory_and_scratch_removes_only_its_own_tables(
    spark,
):
    shared_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    staged = storage.stage(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with storage.Scratch(spark) as scratch:
        scratch.stage(staged)
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before and staged.count() == 3


@pytest.mark.parametrize(
    "job", [peer_components, peer_hops_from_hub, network_footprint_clusters]
)
def test_job_retains_only_staged_tables_read_by_its_result(spark, data_dir, job):
    shared_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    paths_before = set(shared_dir.iterdir())
    input_files = " ".join(job(spark, data_dir).inputFiles())
    assert all(
        path.name in input_files
        for path in set(shared_dir.iterdir()) - paths_before
        if path.name.startswith(("staged", "scratch"))
    )


def test_cluster_requires_configured_shared_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(cluster_session)


def test_write_once_does_not_commit_failed_attempt(spark, tmp_path):
    path = str(tmp_path / "table")

    def write_then_fail(output_dir):
        spark.range(1).write.parquet(output_dir)
        raise OSError("failure made up for the test")

    with pytest.raises(OSError):
        storage.write_once(spark, path, write_then_fail)
    assert storage.write_once(spark, path, spark.range(2).write.parquet)
    assert not storage.write_once(spark, path, spark.range(3).write.parquet)
    assert spark.read.parquet(path).count() == 2


def test_append_does_not_commit_output_of_killed_or_failed_jobs(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.range(2).withColumn("snapshot_date", F.lit(day(1)))
    df.write.partitionBy("snapshot_date").parquet(
        f"{path}/_temporary/0/task_0_0000_m_000000"
    )
    assert_rows(read_dated_table(spark, path, df.schema), [])
    append_by_date(df, path)
    with pytest.raises(Exception, match="made up for the test"):
        append_by_date(
            df.withColumn(
                "id", F.expr("if(id = 1, raise_error('made up for the test'), id)")
            ),
            path,
        )
    assert_rows(read_dated_table(spark, path, df.schema), [(0, day(1)), (1, day(1))])


def test_concurrent_appends_lose_no_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    blocked_marker = tmp_path / "waiting"
    release_marker = tmp_path / "overtaken"
    df = spark.range(2, numPartitions=2).withColumn("snapshot_date", F.lit(day(1)))

    def wait_until(condition):
        deadline = time.monotonic() + 60
        while not condition() and time.monotonic() < deadline:
            time.sleep(0.05)

    def block_second_task(batches):
        for batch in batches:
            if batch["id"].to_pylist() == [1]:
                blocked_marker.touch()
                wait_until(release_marker.exists)
            yield batch

    def append_and_release():
        wait_until(lambda: blocked_marker.exists() and any(tmp_path.rglob("task_*")))
        append_clustered(df, path)
        release_marker.touch()

    run_concurrently(
        spark,
        [
            lambda: append_clustered(df.mapInArrow(block_second_task, df.schema), path),
            append_and_release,
        ],
    )
    assert_rows(
        read_dated_table(spark, path, df.schema), [(0, day(1)), (1, day(1))] * 2
    )


@pytest.mark.parametrize("overtaken", [False, True])
def test_new_partition_commits_in_one_rename_unless_created_concurrently(
    spark, tmp_path, monkeypatch, overtaken
):
    path = str(tmp_path / "table")
    original_rename = storage._rename
    commit_targets = []
    df = spark.range(6, numPartitions=6).withColumn("snapshot_date", F.lit(day(1)))

    def intercept_rename(file_system, source, target):
        if "_draft" not in target.toString():
            if overtaken and not commit_targets:
                spark.range(6, 7).write.parquet(target.toString())
            commit_targets.append(target.toString())
        original_rename(file_system, source, target)

    monkeypatch.setattr(storage, "_rename", intercept_rename)
    append_clustered(df, path)
    assert len(commit_targets) == (7 if overtaken else 1)
    assert_rows(
        read_dated_table(spark, path, df.schema),
        [(row_id, day(1)) for row_id in range(6 + overtaken)],
    )


def test_interrupted_load_resumes_without_inserting_duplicates(spark, tmp_path):
    html = build_table_block(
        "prefixes", "<tr><td><a>a</a><tr><td><a>b</a>"
    ) + build_table_block("peers6", "<tr><tr>")
    stored = [("AS1", 4, day(1), "c", None, "key")] * 2
    data_dir = write_tables(
        tmp_path,
        routing_pages=[landed(1, html, at(1)), landed(2, html, at(2))],
        prefixes=stored,
    )
    warehouse = Warehouse(spark).adopt(data_dir, TABLES)
    load_pages(
        {"routing": read_table(spark, data_dir, "routing_pages").filter("page_id = 1")},
        (PREFIX_V4,),
        warehouse,
    )
    assert_rows(
        resume_load(warehouse, data_dir),
        [
            ("prefixes", 4, day(1), 2, 2, 3, 0),
            ("prefixes", 4, day(2), 0, 2, 2, 0),
            ("peers", 6, day(1), 0, 1, 1, 0),
            ("peers", 6, day(2), 0, 1, 1, 0),
        ],
    )


def test_saved_pages_round_trip_byte_for_byte(spark, tmp_path):
    pages = {1: f"{BOM}a\r\nb\n", 2: " \n", 3: " \n", -4: "\N{GLOBE WITH MERIDIANS}\0"}
    pages_dir = str(tmp_path / "saved pages")
    df = spark.createDataFrame(list(pages.items()), ["page_id", "html"])
    write_text_files(
        df,
        pages_dir,
        F.lit(str(day(1))),
        F.format_string("%d.html", "page_id"),
        F.col("html"),
    )
    assert_rows(
        ingest_html_files(spark, pages_dir, str(tmp_path / "table")),
        [
            (
                page_id,
                day(1),
                len(html.encode()),
                html.count("\n"),
                hashlib.md5(html.encode()).hexdigest(),
            )
            for page_id, html in pages.items()
        ],
    )
