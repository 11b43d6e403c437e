"""Spark session setup, shared storage for executors, and reliable checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PREFERRED_SETTINGS = {
    # The JVM does not JIT-compile larger methods, which casting the 53 extract columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_ROW_GROUP_BYTES = 128 * 2**20

Result = TypeVar("Result")


def create_session(app_name: str = "starhaul") -> SparkSession:
    """Get or create a session, applying any ``PREFERRED_SETTINGS`` not already set by spark-submit or the caller."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors share the driver's local file system."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only on a single machine."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starhaul-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that all downstream steps see the same data."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def work_table(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like :func:`checkpoint`, but as Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    folder = new_work_folder(spark, "work")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the query plan's size in bytes: the file size for a scan, otherwise an estimate."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def on_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition a table with few files across all cores before expensive per-row work. Large tables are unchanged.

    Each Parquet row group is read by a single task, regardless of how many cores are available.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    uses_all_cores = (
        estimated_bytes(rows) > num_cores * _ROW_GROUP_BYTES
        or len(rows.inputFiles()) >= num_cores
    )
    return rows if uses_all_cores else rows.repartition(num_cores)


def run_together(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
