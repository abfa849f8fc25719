"""Execution helpers for reliable checkpoints, concurrent actions and single evaluation of columns."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach and that outlives any of them: ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="zonemeter-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame with ``materialize`` and collect aggregate metrics without running an extra job.

    Metrics are read from the executed plan. An ``Observation`` would make the session unserializable,
    which breaks Spark ML models that have a training summary.
    """
    metric_exprs = [value.alias(key) for key, value in aggregates.items()]
    observation_name = uuid.uuid4().hex
    observed = frame.observe(observation_name, *metric_exprs)
    checkpointed = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().get(observation_name)
    values = (
        map(metrics.get().get, range(len(metric_exprs)))
        if metrics.isDefined()
        else checkpointed.agg(*metric_exprs).first()
    )
    return checkpointed, dict(zip(aggregates, values, strict=True))


@contextmanager
def kept_in_columns(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk within a ``with`` block. The columnar cache lets each scan prune columns.

    A checkpoint would be read one full row at a time. Partitions lost with an executor are recomputed.
    """
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions, such as writes, concurrently. The first failure is raised after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated once per row.

    When Spark pushes a filter below a projection, it inlines the column's full expression at every
    reference. Wrapping the value in a one-element ``explode`` blocks that pushdown, while filters on
    other columns are still pushed down to the scan.
    """
    frame = frame.withColumns(columns)
    for name in columns:
        frame = frame.withColumn(name, explode(array(name)))
    return frame
