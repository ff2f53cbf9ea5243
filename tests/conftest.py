import os
import uuid
from pathlib import Path

import pytest

from skyfurrow.settings import build_session
from skyfurrow.sources.workspace import Workspace
from tests import made_up_tables
from tests.support import LARGE_SCALE_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), made_up_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def as_if_huge(spark):
    """Force small inputs through the code paths for hot keys and tables too large to broadcast."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_scale(request):
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
