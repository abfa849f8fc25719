"""Test that results are unchanged when shuffle output is lost, as happens on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from zonemeter.llm.queries import (
    document_shards,
    exact_duplicate_groups,
    near_duplicate_groups,
    packed_pieces,
    source_divergence,
    token_alignments,
)


def lose_shuffle_output(spark):
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")


@contextmanager
def losses_under_running_jobs(spark, jobs_apart=3):
    """Lose all shuffle output again and again, each time while a job runs. Gives the ids of the jobs that were hit."""
    stop_event = Event()
    affected_job_ids = []
    tracker = spark.sparkContext.statusTracker()

    def inject_faults():
        while not stop_event.wait(0.02):
            active_job_ids = list(tracker.getActiveJobsIds())
            if active_job_ids and (
                not affected_job_ids
                or max(active_job_ids) >= affected_job_ids[-1] + jobs_apart
            ):
                lose_shuffle_output(spark)
                affected_job_ids.append(max(active_job_ids))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def collect_with_task_count(df, job_group):
    sc = df.sparkSession.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = sorted(df.collect())
        tracker = sc.statusTracker()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return rows, sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


@pytest.mark.parametrize(
    "query", [exact_duplicate_groups, source_divergence, token_alignments]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, small_data_dir, query
):
    result_df = query(spark, small_data_dir).repartition(3)
    query_name = query.__name__
    expected = sorted(result_df.collect())
    _, tasks_before_loss = collect_with_task_count(result_df, f"{query_name} kept")
    lose_shuffle_output(spark)
    actual, tasks_after_loss = collect_with_task_count(result_df, f"{query_name} lost")
    assert tasks_after_loss > tasks_before_loss
    assert actual == expected and expected


@pytest.mark.parametrize(
    "query",
    [
        exact_duplicate_groups,
        source_divergence,
        token_alignments,
        document_shards,
        packed_pieces,
        near_duplicate_groups,
    ],
)
def test_shuffle_loss_during_execution_does_not_change_results(
    spark, small_data_dir, query
):
    expected = sorted(query(spark, small_data_dir).collect())
    with losses_under_running_jobs(spark) as affected_job_ids:
        actual = sorted(query(spark, small_data_dir).collect())
    assert affected_job_ids
    assert actual == expected and expected
