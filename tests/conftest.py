"""Fixtures shared by all tests."""

import os
import sys
import time
from pathlib import Path

import pytest

from tallymill.plans.scratch import ScratchTable
from tallymill.session import build_session, overridden
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_PLAN_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    os.environ["PYSPARK_PYTHON"] = sys.executable
    session = build_session(
        "tallymill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Task startup and code generation dominate the runtime on tiny inputs.
            "spark.default.parallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def large_scale_plans(spark):
    with overridden(spark, LARGE_SCALE_PLAN_CONF):
        yield


@pytest.fixture(params=["small-scale", "large-scale"])
def either_scale(request):
    """Run a test with both small-scale and large-scale query plans."""
    if request.param == "large-scale":
        request.getfixturevalue("large_scale_plans")


@pytest.fixture
def scratch_rows(monkeypatch) -> list[int]:
    """Record the row count of each scratch table materialized during a test."""
    row_counts = []
    original_init = ScratchTable.__init__

    def init_and_record_count(table, df):
        original_init(table, df)
        row_counts.append(table.extent().rows)

    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_count)
    return row_counts
