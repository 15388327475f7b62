import os
import tempfile

import pytest

from attrition.session import build_session


def pytest_configure(config):
    os.environ.setdefault("PYSPARK_PYTHON", "python")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="attrition-test-ckpt-")
    out = tempfile.mkdtemp(prefix="attrition-test-out-")
    session = build_session(
        "attrition-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": ckpt, "attrition.output.dir": out,
               "spark.driver.memory": "4g",
               "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")
