"""Tests for running Spark actions concurrently."""

from functools import partial
from threading import Barrier

from reelstock.concurrency import run_concurrently


def test_concurrent_actions_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=30)

    def set_and_read(value: str) -> str:
        spark.sparkContext.setLocalProperty("reelstock.owner", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("reelstock.owner")

    assert run_concurrently(
        spark, partial(set_and_read, "a"), partial(set_and_read, "b")
    ) == ["a", "b"]
