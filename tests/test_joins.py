"""Lookup tables are broadcast only while they are small. All rows are made up for the test."""

import pytest

from candlewick.operators.joins import join_small


@pytest.mark.parametrize("bounds, broadcast", [({}, True), ({"max_rows": 2}, False), ({"max_bytes": 1000}, False)])
def test_broadcast_within_both_bounds(spark, bounds, broadcast):
    large = spark.createDataFrame([(i % 4, None if i % 3 else "x") for i in range(20)], "key int, text string")
    small = spark.createDataFrame([(0, "a" * 2000, [1]), (1, None, None), (2, "b", [])], "key int, text string, list array<int>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_small(large, small, "key", **bounds)
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().toString()) == broadcast
        assert joined.count() == 20
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_lookup_table(spark):
    large, none = spark.range(3), spark.createDataFrame([], "id long, name string")
    assert [tuple(r) for r in join_small(large, none, "id").orderBy("id").collect()] == [(0, None), (1, None), (2, None)]
