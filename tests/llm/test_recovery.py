"""Verify that operators return the same rows after losing shuffle output, as on executor failure."""

import random
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import create_docs_from_texts, apply_random_edits, generate_text
from tillflow.llm.minhash import near_duplicates
from tillflow.llm.repeats import remove_repeats


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output whenever a job starts, and yield the set of those job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = env.mapOutputTracker()
    executor_id = env.executorId()
    job_ids: set[int] = set()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - job_ids:
                job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    watcher = threading.Thread(target=drop_shuffle_outputs)
    watcher.start()
    try:
        yield job_ids
    finally:
        stop_event.set()
        watcher.join()


def count_stage_retries(spark: SparkSession, job_ids: set[int]) -> int:
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in map(status_tracker.getJobInfo, job_ids)
        if job
        for stage_id in job.stageIds
    }
    return sum(
        stage.currentAttemptId
        for stage in map(status_tracker.getStageInfo, stage_ids)
        if stage
    )


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats])
def test_recomputes_lost_shuffle_output_with_same_result(spark, operator):
    rng = random.Random(3)
    originals = [generate_text(rng, 150) for _ in range(40)]
    docs = create_docs_from_texts(
        spark,
        [
            apply_random_edits(rng, text, num_edits)
            for text in originals
            for num_edits in range(3)
        ],
    )
    expected = operator(docs).orderBy("doc_id").collect()
    with losing_shuffles(spark) as job_ids:
        actual = operator(docs).orderBy("doc_id").collect()
    assert count_stage_retries(spark, job_ids) > 0
    assert actual == expected
