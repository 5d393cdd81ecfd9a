import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from fiscalflow.session import build_session

    s = build_session(
        "local[4]",
        app_name="fiscalflow-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g", "spark.fiscalflow.parsePartitions": "4"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fiscalflow-test-ckpt-"))
    yield s
    s.stop()
