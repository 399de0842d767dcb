import os

import pytest

from netledger.session import build_session
from tests.support.odd_rows import build_edge_case_rows
from tests.support.tables import write_tables
from tests.support.tied_rows import generate_tied_rows


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that jobs are checked on",
    )


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC, since results must not depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return a folder of the sample tables with tied and edge-case rows added to each."""
    sample_dir = _sample_folder(request.config.getoption("--sample"))
    with_ties_dir = write_tables(
        tmp_path_factory.mktemp("tables"), on_top_of=sample_dir, **generate_tied_rows()
    )
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        on_top_of=with_ties_dir,
        **build_edge_case_rows()
    )


@pytest.fixture(scope="session")
def large_data_dir():
    """Return a folder of sample tables with enough networks for model evaluation."""
    return _sample_folder("sf0.1")
