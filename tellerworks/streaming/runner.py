"""Read a landing folder as a stream and apply each micro-batch to a store exactly once.

On restart, Spark replays any unfinished batch. The ID of the last applied batch is written in the same
commit as that batch's changes, so a replay is detected and skipped. No job uses a watermark, so
late-arriving rows are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellerworks.errors import LedgerError
from tellerworks.jobs.compaction import Reduction, compact_small_folders
from tellerworks.schema import Table
from tellerworks.sources.files import HadoopFileSystem
from tellerworks.sources.store import Store


def read_landing_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in `folder` as a stream, using the declared schema of `table`."""
    reader = spark.readStream.schema(table.ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
    reduce: Reduction | None = None,
) -> StreamingQuery:
    """Apply each batch of `stream` to `store`, resuming from the checkpoint saved there under `name`.

    The query stops once it has processed all available data, unless `every` sets a trigger interval such as
    `1 minute`. Small folders written by batches are compacted as it runs, applying `reduce` if given.
    """
    last_batch_key = f"last batch of {name}"
    checkpoint_path = f"{store.root}/_progress/{name}"
    if store.mark(last_batch_key) is not None and not HadoopFileSystem(
        store.spark, store.root
    ).exists(checkpoint_path):
        raise LedgerError(
            f"The stream {name} has run before, but its progress at {checkpoint_path} is gone."
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.mark(last_batch_key)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # Spark only commits aggregation state for a batch that has been fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        folders_before = {table: store.folders(table) for table in store.names()}
        with store.commit():
            process_batch(batch)
            for table in store.names():
                if store.folders(table) != folders_before.get(table):
                    compact_small_folders(store, table, reduce)
            store.set_mark(last_batch_key, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_batch_once).trigger(**trigger).start()
