"""Shared streaming utilities for exactly-once batch writes and query startup."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starhaul.session import overridden, shuffle_partitions
from starhaul.sources.files import WATCH_OPTIONS
from starhaul.sources.warehouse import Draft, Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's state changes, and skip the read-before-write needed only for the row count metric.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def watch_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in ``folder`` and its subfolders."""
    return spark.readStream.schema(schema).options(**WATCH_OPTIONS).parquet(folder)


def warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that writes each batch to a draft with ``apply_batch`` and publishes it with the batch ID.

    Writes are idempotent: when Spark retries the last batch after a crash, it is not reapplied if its ID is
    already published. The checkpoint is stored in the warehouse to keep it with the data. If it is lost, the
    query fails, because it can no longer distinguish new rows from those already processed.
    """
    checkpoint_dir = f"_streams/{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        progress = {
            "query": warehouse.folder.read_json(f"{checkpoint_dir}/metadata")["id"],
            "batch": batch_id,
        }
        last_commit = draft.marks.get(checkpoint_dir)
        if last_commit and last_commit["query"] != progress["query"]:
            raise RuntimeError(
                f"The checkpoint behind {name} is gone; replay its input into a new warehouse"
            )
        if last_commit and batch_id <= last_commit["batch"]:
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(draft, batch)
        draft.mark(checkpoint_dir, progress)
        draft.publish()

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.folder.path(checkpoint_dir)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query from its checkpoint. The number of state partitions cannot change after the first run.

    State holds one key per order or change, so it is stored in RocksDB instead of on the heap, unless the
    session config overrides this.
    """
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(
        state_partitions or shuffle_partitions(spark)
    )
    with overridden(spark, settings):
        return writer.start()


def process_available(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Run a query with :func:`start` and block until it has processed all available data and stopped."""
    start(spark, writer.trigger(availableNow=True), state_partitions).awaitTermination()
