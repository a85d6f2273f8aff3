import os
import tempfile

import pytest

from basketry.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "basketry-tests",
                            {"spark.sql.shuffle.partitions": "4",
                             "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests have no cluster setting, so they name their own checkpoint folder.
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="basketry-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
