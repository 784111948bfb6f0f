import os
import tempfile

import pytest

from decennial import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="decennial-test-")
    session = build_session("local[*]", "decennial-tests", 8,
                            {"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="decennial-case-")
