import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.forum import write_forum
from tests.helpers import (
    MONDAY_EPOCH_SECONDS,
    LOW_LIMIT_OVERRIDES,
    make_comment,
    make_df,
    override_spark_conf,
)
from threadlens.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler: on tiny tables it costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("forum")
    write_forum(folder)
    return str(folder)


@pytest.fixture(scope="session")
def two_threads(spark) -> DataFrame:
    """Ten synthetic comments whose expected features were computed by hand."""
    rows = [
        ("a", "p", "p", "u1", 0, 10, "Hello World!"),
        ("b", "a", "p", "u2", 60, 3, "see http://x.example now"),
        ("c", "b", "p", "u1", 180, None, "[deleted]"),
        ("d", "c", "p", "u3", 240, -2, "I Deleted it"),
        ("e", "a", "p", "u2", 60, 1, None),
        ("f", "p", "p", "[deleted]", 3_600, None, "[deleted]"),
        ("g", "q", "q", "AutoModerator", 86_400, 1, "Rules: &gt; READ"),
        ("h", "absent", "q", "u3", 86_460, 5, "why? why?"),
        ("i", "h", "q", "u3", 86_490, 2, "ok"),
        ("j", "a", "p", "u3", 300, 4, "fine"),
    ]
    comments = [
        make_comment(
            key,
            parent,
            link_id=link_id,
            author=author,
            created_utc=MONDAY_EPOCH_SECONDS + offset,
            ups=ups,
            body=body,
        )
        for key, parent, link_id, author, offset, ups, body in rows
    ]
    return make_df(spark, comments)


@pytest.fixture
def tight_limits(spark):
    with override_spark_conf(spark, LOW_LIMIT_OVERRIDES):
        yield
