"""Replay stored rows as a stream to backfill a streaming job."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starhaul.session import new_work_folder, shuffle_partitions
from starhaul.sources.extracts import RESTORED_LINE_END, restore_files, watch_extracts
from starhaul.sources.files import Folder
from starhaul.sources.warehouse import Warehouse
from starhaul.streaming.runtime import StreamingJob, process_available, watch_parquet

DELIVERY = "delivery"

_BYTES_PER_STATE_PARTITION = 2**18


def replay_tables(
    job: Callable[..., DataStreamWriter], *tables: DataFrame
) -> Warehouse:
    """Replay tables through a streaming job into a new warehouse, in ``delivery`` order.

    The job is called with one stream per table, followed by the warehouse.
    """
    spark = tables[0].sparkSession
    folders = []
    streams = []
    warehouse = Warehouse(spark)
    for df in tables:
        folder = Folder(spark, new_work_folder(spark, "replay"))
        df.write.parquet(folder.path("pending"), partitionBy=DELIVERY)
        folders.append(folder)
        streams.append(
            watch_parquet(spark, folder.make("landing"), df.drop(DELIVERY).schema)
        )
    _replay_deliveries(spark, folders, "parquet", job(*streams, warehouse))
    return warehouse


def replay_archive(extract_lines: DataFrame, job: StreamingJob) -> Warehouse:
    """Replay archived extract lines as CSV files with headers. See :func:`replay_tables`."""
    spark = extract_lines.sparkSession
    folder = Folder(spark, new_work_folder(spark, "replay"))
    warehouse = Warehouse(spark)
    restore_files(extract_lines, folder.path("pending"), [DELIVERY])
    stream = watch_extracts(spark, folder.make("landing"), line_end=RESTORED_LINE_END)
    _replay_deliveries(spark, [folder], "csv", job(stream, warehouse))
    return warehouse


def _replay_deliveries(
    spark: SparkSession,
    folders: list[Folder],
    file_format: str,
    writer: DataStreamWriter,
) -> None:
    """Move pending deliveries to the landing folder in order, restarting the stream from its checkpoint for each."""
    if not any(folder.children("pending") for folder in folders):
        # An empty file still triggers a micro-batch, so the job creates its tables.
        spark.range(0).write.save(folders[0].path(f"pending/{DELIVERY}=0"), file_format)
    state_partitions = math.ceil(
        (sum(folder.size("pending") for folder in folders) + 1)
        / _BYTES_PER_STATE_PARTITION
    )
    delivery_dirs = {name for folder in folders for name in folder.children("pending")}
    for name in sorted(delivery_dirs, key=lambda name: int(name.partition("=")[2])):
        for folder in folders:
            if folder.exists(f"pending/{name}") and not folder.rename(
                f"pending/{name}", f"landing/{name}"
            ):
                raise OSError(f"Could not land {folder.path('pending')}/{name}")
        process_available(
            spark, writer, min(state_partitions, shuffle_partitions(spark))
        )
