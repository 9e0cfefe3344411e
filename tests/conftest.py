import os
import tempfile

import pytest

from recoverlake.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="recoverlake-test-ckpt-")
    session = build_session("local[4]", app_name="recoverlake-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows sample in the test data folder")
    return path
