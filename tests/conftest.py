import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from feedcraft.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="feedcraft-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.compare import duck

    return duck(sf001)
