import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes only from the environment.
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    """A data folder: sf0.001, sf0.01, sf0.1, or "odd" (a small copy with NULLs and repeats)."""
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playstar-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("playstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return sf_dir("sf0.01")
