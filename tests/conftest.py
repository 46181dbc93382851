"""Shared pytest fixtures."""

import pytest

from chartlens.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a non-UTC time zone to expose results that depend on the time zone."""
    conf = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration, and restore the original values after the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and automatic broadcast joins so that small inputs execute like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory of small tables with ties, nulls, duplicates and malformed files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every written DataFrame, including all intermediate results."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    return plans


@pytest.fixture
def collected_plans(spark, monkeypatch):
    """Capture the physical plan of every collected DataFrame."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    return plans
