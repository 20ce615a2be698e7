from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from sparkprep.filesystem import make_folder, get_absolute_path
from sparkprep.operators.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from sparkprep.session import session_builder
from sparkprep.sources.inline import literal_table
from sparkprep.workspace import new_folder, new_schema

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    # Generated classes run only briefly in tests, so the optimising JIT compiler would cost more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Force small test inputs to use the query plans intended for large tables.
LARGE_SCALE_SETTINGS = {
    GROUP_ROWS_SETTING: "4",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession with four threads and up to two attempts per task."""
    session = (
        session_builder("sparkprep-tests")
        .master("local[4,2]")
        .config(map=LOCAL_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def schema(spark):
    return new_schema(spark, "test")


@pytest.fixture
def leftovers(spark, schema, monkeypatch):
    """Return a function that lists the paths the test left in the shared directory, excluding its schema.

    Other processes may also use that directory, so the test runs in an isolated subdirectory.
    """
    isolated_dir = new_folder(spark, "watched")
    make_folder(isolated_dir)
    monkeypatch.setattr("sparkprep.workspace.shared_folder", lambda _: isolated_dir)
    return lambda: set(Path(get_absolute_path(isolated_dir)).iterdir())


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request, configure):
    """Run a test with both the small-table and large-table query plans."""
    configure(LARGE_SCALE_SETTINGS if request.param == "as_if_huge" else {})
