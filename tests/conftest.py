import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Small models keep the tests quick; some ask for other settings by name.
os.environ.setdefault("CROPGAP_MODEL_PRESET", "light")
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([sys.path[1], os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from cropgap.session import build_session, work_dir

    s = build_session("local[8]", app="cropgap-tests", shuffle_partitions=8)
    work_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
