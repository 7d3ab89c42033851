import os
import tempfile

import pytest

from transit_spark.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR (which must be set)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="transit_spark_tests", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="transit-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
