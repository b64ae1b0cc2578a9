import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import local_session
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(app="ledgerline-tests", cores=4, shuffle_partitions=4, extra={
        "spark.ledgerline.warehouse": os.path.join(run, "warehouse"),
        "spark.checkpoint.dir": os.path.join(run, "checkpoints"),
    })
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
