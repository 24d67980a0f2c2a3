import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("batchloom-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="batchloom-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def write_files(folder, files: dict) -> str:
    """Write ``{name: text}`` as UTF-8 files with LF endings; return the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return str(folder)


def lines_frame(spark, lines, file_name="f.txt"):
    """A line table ``(file_name, line_offset, line)`` with offsets from UTF-8 lengths."""
    rows, offset = [], 0
    for line in lines:
        rows.append((file_name, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file_name string, line_offset long, line string")
