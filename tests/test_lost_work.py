"""Tests that job results are unchanged when shuffle output is lost, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from cartwright.jobs import discover_jobs
from cartwright.operators import running
from tests.support.comparison import collect_sorted_rows

JOBS = discover_jobs()


@contextmanager
def losing_shuffle_output(spark):
    """Simulate shuffle file loss by repeatedly unregistering the only executor's map outputs.

    The interval grows exponentially so that the job can finish even on a slow machine.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output_until_stopped():
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds := delay_seconds * 1.1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_output_until_stopped)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name",
    [
        "customer_order_history",
        "load_customers",
        "place_orders",
        "renumber_keys_cascade",
    ],
)
def test_row_numbers_and_generated_ids_are_stable_after_shuffle_loss(
    spark, sample_dir, many_partitions, monkeypatch, name
):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 100)
    baseline_rows = collect_sorted_rows(JOBS[name](spark, sample_dir))
    with losing_shuffle_output(spark):
        assert collect_sorted_rows(JOBS[name](spark, sample_dir)) == baseline_rows
