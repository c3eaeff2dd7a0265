import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from creditmart.plans.datamart import Datamart
from creditmart.session import session_builder
from creditmart.sources.versions import VersionStore
from tests.builders import split_into

# Each example runs a Spark job over many values, so a few suffice, deadlines are meaningless and shrinking is too slow.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that retries a failed task once, to mimic task retries on a cluster."""
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(spark, request) -> SparkSession:
    """Run the test with ANSI mode enabled and again with it disabled."""
    original_ansi_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", original_ansi_mode)


@pytest.fixture(params=[2**27, 5], ids=["one split", "tiny splits"])
def any_splits(spark, request) -> SparkSession:
    """Run the test with one input split per small file and again with splits of a few bytes."""
    with split_into(spark, request.param):
        yield spark


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that lets a job write all its rows and then fails it at the publish step."""

    @contextmanager
    def fail_on_publish():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(VersionStore, "publish", Mock(side_effect=InterruptedError))
            yield

    return fail_on_publish


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def mart(spark, tmp_path) -> Datamart:
    return Datamart(spark, str(tmp_path / "mart"))
