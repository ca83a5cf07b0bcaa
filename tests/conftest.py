from __future__ import annotations

import pytest

from tests.awkward_deliveries import generate_edge_case_tables, write_source_tables
from tests.support import FAST_STARTUP_JVM_OPTIONS, get_sample_dir, setting
from tierline import Lake, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def deliveries(spark, tmp_path_factory) -> dict[str, str]:
    """Return the source table directories for the smallest sample, an edge-case dataset and an empty dataset."""
    return {
        "sample": get_sample_dir("sf0.001"),
        "awkward": write_source_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_source_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path))


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test with and without automatic broadcast joins to cover both small-table and large-table plans."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield
