"""Shared Spark session and source table fixtures."""

from functools import partial

import pytest
from hypothesis import settings

from cashtally.session import BLOOM_FILTER_WORDS_CONF, TASK_ROWS_CONF, build_session
from tests.support.messy import generate_messy_tables
from tests.support.tables import deliver

settings.register_profile("spark", deadline=None, database=None, derandomize=True)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def strained(spark):
    """Return a non-UTC session that exercises large-scale code paths on small tables.

    Groups of a few dozen rows count as skewed, Bloom filters saturate, automatic broadcast joins
    are disabled and Python workers receive tiny Arrow batches.
    """
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "16")
    session.conf.set(BLOOM_FILTER_WORDS_CONF, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return the path to source tables with many nulls, duplicates and ties."""
    return deliver(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=2))


@pytest.fixture
def source(tmp_path):
    """Return a function that appends rows to per-test source tables and returns their path."""
    return partial(deliver, tmp_path / "source")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
