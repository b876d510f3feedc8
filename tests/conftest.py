import os
from pathlib import Path

import pytest

from tests.building import write_edge_case_recordings, write_recordings
from ticklake.session import build_session

# The tests run many tiny jobs, which are fastest with quick JIT compilation and a small heap.
_SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ticklake-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{_SHORT_RUN_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # A half-hour UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the directory of recorded datasets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of synthetic edge-case datasets."""
    return write_edge_case_recordings(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty datasets."""
    return write_recordings(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "awkward"])
def data(request) -> str:
    """Parametrize a test over the recorded and edge-case data directories."""
    return request.getfixturevalue(request.param)
