import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[*]").appName("equimap-tests")
               .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="equimap-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def gazetteer(spark):
    rows = [(31, "Dravuni", 3, "West"), (32, "Obrano", 2, "South"), (11, "Amberu", 1, "Capital"),
            (51, "Quenda", 5, "East"), (41, "Ulbaro", 4, "North")]
    return spark.createDataFrame(rows, "district_code int, district_name string, province_code int, province_name string")


@pytest.fixture(scope="session")
def aliases(spark):
    rows = [("capital city", "Capital"), ("capital", "Capital"), ("western province", "West"), ("west", "West"),
            ("eastern province", "East"), ("east", "East")]
    return spark.createDataFrame(rows, "alias string, province_name string")
