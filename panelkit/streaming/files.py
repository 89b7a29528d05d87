"""A streaming Parquet file source and a ``foreachBatch`` sink for stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkit.sources.filesystem import FileSystem, escape_glob
from panelkit.sources.folders import RECURSIVE_READ_OPTIONS, with_partition_columns
from panelkit.sources.store import StoredTable

FILES_PER_BATCH = 2000


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a streaming DataFrame."""
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so wrap the file name in a brace glob.
        parent_dir, separator, file_name = escape_glob(path).rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark permanently ignores files over a week older than the newest one seen.
    stream_df = reader.option("maxFileAge", "36500d").parquet(
        path, **RECURSIVE_READ_OPTIONS
    )
    return with_partition_columns(stream_df, path)


def start_foreach_batch(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, using ``availableNow`` if no ``trigger_interval`` is given.

    A micro-batch can be replayed after a restart, so ``process_batch`` must be idempotent. The
    checkpoint is stored in the table directory, so that both are retained or deleted together.
    Files superseded by this run are retained for one more batch to let readers finish.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.remove_own_superseded()
        process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{table.root}/_checkpoint").start()
