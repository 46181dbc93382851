"""Tests for temporary Spark session config overrides."""

from contextlib import ExitStack

from chartlens.session import session_setting

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(session_setting(spark, _SHUFFLE_PARTITIONS_CONF, "77"))
        first_stack.close()
        assert spark.conf.get(_SHUFFLE_PARTITIONS_CONF) == "77"
    assert spark.conf.get(_SHUFFLE_PARTITIONS_CONF) == original_value
