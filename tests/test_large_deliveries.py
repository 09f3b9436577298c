"""Rows of a large delivery are spread over tasks: they are never sent to one place by the file they came in."""

import pytest

from ridelens.plans import delivery_changes, load, staging
from ridelens.schema import MART_SCHEMA, RAW_SCHEMA


@pytest.fixture
def large_tables(spark):
    """Lets Spark take every table for too large to be copied to all tasks."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def joins(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [kind for kind in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin") if kind in plan]


def test_compared_deliveries_stay_where_they_are_read(spark, large_tables):
    assert joins(delivery_changes.compared_rows(spark.createDataFrame([], RAW_SCHEMA))) == ["BroadcastHashJoin"]


def test_current_deliveries_stay_where_they_are_read(spark, large_tables):
    assert joins(staging.current_delivery_rows(spark.createDataFrame([], RAW_SCHEMA))) == ["BroadcastHashJoin"]


def test_merged_trips_stay_where_they_are_read(spark, large_tables):
    merged = load.merged_mart(spark.createDataFrame([], MART_SCHEMA), spark.createDataFrame([], RAW_SCHEMA))
    assert joins(merged) == ["BroadcastHashJoin"]
