import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def tables(scale: str) -> str:
    """Folder of the parquet tables at one scale (``sf0.001``, ``sf0.01``, ``odd``)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="sparkscrub-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sparkscrub-tests")
        .config("spark.driver.memory", "6g")  # all tests share one session
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone with daylight saving time: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Mexico_City")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        # Tests own their session, so they name the shared folder jobs write to.
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="sparkscrub-run-")
