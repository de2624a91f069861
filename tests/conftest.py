import os

import pytest

from tests import odd_rows
from tests.inputs import InputFolder
from tickframe.schemas import INPUT_SCHEMAS
from tickframe.session import build_session, local_mode_conf
from tickframe.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(local_mode_conf(cores=8, memory_gb=4) | conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated sample data for all input tables, with tens of thousands of rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of handwritten edge cases for all input tables."""
    return InputFolder(tmp_path_factory.mktemp("odd")).land(**odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory in which every input table exists but is empty."""
    return InputFolder(tmp_path_factory.mktemp("empty")).land(
        **dict.fromkeys(INPUT_SCHEMAS, ())
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs(spark, tmp_path):
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
