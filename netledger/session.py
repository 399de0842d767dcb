"""SparkSession setup for the CLI, and a helper for running independent writes concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings only tune performance and resource usage; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small write opens one file per date, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Loops and micro-batches repeat the same stages; these settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Pages can be hundreds of kilobytes each, so keep batches small.
    ARROW_BATCH_SETTING: "16m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("netledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the library's Arrow batch size limit to an externally created session, unless one is already set."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, SETTINGS[ARROW_BATCH_SETTING])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that none is blocked by another's straggler tasks.

    Waits for all actions to finish before raising the first failure.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
