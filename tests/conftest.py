import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from meterloom import build_session
from meterloom.operators.hot_keys import GROUP_ROWS_OPTION, PARTS_OPTION
from meterloom.sinks.store import Store
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a fractional-hour UTC offset to expose time zone dependencies."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.driver.memory": "6g",
        # Reduce file creation overhead, which adds up across thousands of tiny jobs.
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session options for the duration of a test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_groups(set_option: Callable[[str, object], None]) -> None:
    """Lower the hot key threshold so small tables exercise the skew handling paths."""
    set_option(GROUP_ROWS_OPTION, 8)
    set_option(PARTS_OPTION, 40)


@pytest.fixture(params=["whole", "cut"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without hot key splitting."""
    if request.param == "cut":
        request.getfixturevalue("tiny_groups")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), snapshot_every=2)


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
