import os
import tempfile

import pytest

from roadlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on a local session with their own scratch checkpoint folder.
    scratch = tempfile.mkdtemp(prefix="roadlens-test-")
    session = build_session("local[4]", "roadlens-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": scratch,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
