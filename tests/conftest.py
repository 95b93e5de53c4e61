import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from gridvault.session import build_session
    return build_session("local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]
