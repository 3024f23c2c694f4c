"""The Spark session that all tests share."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pitwatch.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="pitwatch-tests-")
    session = build_session(
        "pitwatch-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
