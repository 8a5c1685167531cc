import os
import time

import pytest

from ticklake import build_session

# Spark hands timestamps to Python in the process's local zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="ticklake-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    from ticklake.session import checkpoint_root
    checkpoint_root(s)
    yield s
    s.stop()
