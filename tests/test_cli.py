"""Test the command-line interface."""

import pytest

from netledger import cli
from netledger.sources.tables import read_table
from netledger.streaming.fetch_monitors import health_table
from tests.support.odd_rows import landed
from tests.support.tables import assert_rows, day, write_tables


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= {
        *cli.find_jobs(),
        *cli.find_streams(),
        "single_day_run",
    }


def test_job_accepts_parameters_and_writes_result(spark, tmp_path):
    ports = [
        (speed, f"AS{speed}", day(1), "IX", None, None, f"{speed}G", None, "key")
        for speed in (1, 3)
    ]
    data_dir = write_tables(tmp_path, public_peering=ports)
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "exchange_top_members",
            "--data-dir",
            data_dir,
            "--places",
            "1",
            "--result",
            result_dir,
        ]
    )
    assert_rows(spark.read.parquet(result_dir), [("IX", 1, "AS3", 3000, 2, 0.75)])


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    pages_df = read_table(
        spark, write_tables(tmp_path, routing_pages=[landed(1, "abc")]), "routing_pages"
    )
    pages_df.write.parquet(f"{landing_dir}/routing_pages.parquet")
    for _ in range(2):
        cli.main(
            [
                "follow_fetch_health",
                "--landing-dir",
                landing_dir,
                "--output-dir",
                output_dir,
            ]
        )
    assert_rows(
        health_table(spark, output_dir).read().select("site", "n_pages", "total_bytes"),
        [("routing", 1, 3)],
    )
