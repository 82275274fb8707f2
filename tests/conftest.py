import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tablelab.session import build_session

    session = build_session(master="local[*]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="tablelab-test-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
