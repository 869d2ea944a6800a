"""Spark session setup and helpers that depend on the session configuration."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Limit the Arrow batch size (64 MB by default): several copies of each batch are held outside Spark-managed memory.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def session_builder(app_name: str = "pedalcast") -> SparkSession.Builder:
    """Return a session builder with the settings the jobs are tuned for. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        .config("spark.sql.files.openCostInBytes", "512k")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size from `session_builder` to an externally created session, unless already set."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap file listing parallelism at a few tasks per core instead of one per file, unless already set."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism
        )


def create_non_adaptive_session(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Clone the session with AQE off and a fixed partition count, for long chains of short stages with stable plans."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for config_key in (
        "spark.sql.adaptive.enabled",
        "spark.sql.constraintPropagation.enabled",
    ):
        cloned_session.conf.set(config_key, False)
    cloned_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    cloned_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return cloned_session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder under `spark.checkpoint.dir`, which every executor can reach.

    Where the setting is absent, a local session gets a temporary folder and a cluster an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlsplit(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pedalcast-"))
    elif current_dir is None:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return sc.getCheckpointDir()


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` to the shared checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist `table` for the duration of the `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row work.

    Skip the shuffle if there are already enough partitions to use most cores, as with any large scan.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores)
        if 2 * table.rdd.getNumPartitions() <= num_cores
        else table
    )


def get_task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the partition count for a CPU-bound stage, which Spark must not coalesce by data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        per_core * spark.sparkContext.defaultParallelism,
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
