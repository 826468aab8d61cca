"""Tests for running Spark actions concurrently."""

from threading import Event

import pytest

from jamflow.session import alongside


def test_action_runs_concurrently_and_inherits_job_group(spark):
    sc = spark.sparkContext
    block_entered = Event()
    observed = []

    def action():
        observed.append(
            (block_entered.wait(30), sc.getLocalProperty("spark.jobGroup.id"))
        )

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with alongside(spark, action):
            block_entered.set()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert observed == [(True, "nightly")]


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass


def test_failed_block_waits_for_actions_and_raises_its_own_exception(spark):
    counts = []
    actions = (lambda: 1 / 0, lambda: counts.append(spark.range(5).count()))
    with pytest.raises(KeyError), alongside(spark, *actions):
        raise KeyError
    assert counts == [5]
