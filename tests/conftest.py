import os
import tempfile

import pytest

from wattlane.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="wattlane-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="wattlane-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck_con(data_dir):
    from tests.oracle import duck
    return duck(data_dir)
