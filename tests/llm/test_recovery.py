"""Test that losing shuffle output mid-job, as on executor failure, does not change results."""

import threading
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError

from haulhouse.llm import jaccard_join, substrings, suffix_dedup
from tests.comparing import collect_sorted_rows


@contextmanager
def losing_map_outputs(spark):
    """Unregister one map output from each newly completed shuffle and yield the affected IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    affected_ids = set()
    stop_event = threading.Event()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def unregister_outputs(existing_ids):
        while not stop_event.wait(0.15):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                with suppress(Py4JJavaError):
                    if tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                        affected_ids.add(shuffle_id)

    fault_injector = threading.Thread(
        target=unregister_outputs, args=(get_shuffle_ids(),)
    )
    fault_injector.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "job",
    [
        substrings.substring_dedup,
        suffix_dedup.suffix_array_dedup,
        jaccard_join.jaccard_components,
    ],
)
def test_lost_shuffle_output_is_recomputed(spark, medium_dir, job):
    expected = collect_sorted_rows(job(spark, medium_dir))
    with losing_map_outputs(spark) as affected_ids:
        assert collect_sorted_rows(job(spark, medium_dir)) == expected
    assert affected_ids
