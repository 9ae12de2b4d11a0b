import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes only from the environment.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from jobsift.session import build_session

    session = build_session("local[4]", "jobsift-tests",
                            conf={"spark.sql.shuffle.partitions": "4",
                                  "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")
