import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from rivulet.session import build_session

    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()
