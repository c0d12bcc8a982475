import os
import tempfile

import pytest

from tallyml.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyml-tests-")
    session = build_session(master="local[8]", app_name="tallyml-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": scratch,
                                        "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("sf0.001")
