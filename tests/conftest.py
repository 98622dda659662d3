import pytest

from snagmine.session import get_or_create_session, get_local_mode_settings
from tests import trackers
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        get_local_mode_settings(8)
        | {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def messy_tables(spark, tmp_path_factory) -> str:
    """The smallest sample tracker, with edge-case rows added to every table."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **trackers.make_messy_tracker()
    )


@pytest.fixture(scope="session")
def small_tables(spark, tmp_path_factory) -> str:
    """A tracker with seven bugs, small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("small"), **trackers.SMALL_TRACKER)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
