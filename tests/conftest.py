import pytest
from pyspark.sql import SparkSession
from support import DATA_ROOT


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_ROOT / "odd")
