"""Fault injection helpers that simulate node failures in a running job."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


@contextmanager
def stopping_at(owner: object, function: str, call_no: int = 1) -> Iterator[None]:
    """Patch a function to fail on its n-th call, and assert that the block raises that error."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, times: int = 3) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output up to ``times`` times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def remove_shuffle_output() -> None:
        for _ in range(times):
            if not finished.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        finished.set()
        thread.join()
