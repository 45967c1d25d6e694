"""Helpers for reading feeds as streams and writing streams to tables.

A job stores its checkpoint in its output folder, next to its tables. Rerunning the job with the
same folder resumes from the checkpoint and processes only new data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dialwright.sources import files
from dialwright.sources.exports import nullify_non_finite
from dialwright.sources.incremental import KeyedTable
from dialwright.sources.schemas import ExportSchema
from dialwright.sources.sinks import empty_table
from dialwright.sources.workspace import short_lived_folders

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_CLUSTER_PARTITIONS = 200


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit options for a streaming job.

    Attributes:
        interval: How often to poll for new files, such as ``"15 minutes"``; the job then runs until
            it is stopped. If unset, the job processes all available data and returns.
        files_per_batch: Maximum number of files per micro-batch, to process a backlog in steps.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerOptions()


def read_export_stream(
    spark: SparkSession,
    path: str,
    export: ExportSchema,
    trigger_options: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, using the export's schema."""
    if files.is_file(spark, path):
        # The file source accepts only directories and glob patterns.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(export.schema)
    if trigger_options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_options.files_per_batch)
    return nullify_non_finite(reader.parquet(path))


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_options: TriggerOptions
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location and trigger."""
    trigger = (
        {"processingTime": trigger_options.interval}
        if trigger_options.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_folder: str,
    trigger_options: TriggerOptions,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch id.

    After a failure the batch is replayed with the same id, which lets the incremental tables
    detect the replay.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_folders(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_with_cleanup
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = start(writer, f"{output_folder}/_checkpoint", trigger_options)
    await_queries(query)


def upsert_aggregates(
    aggregates_df: DataFrame,
    key_cols: Sequence[str],
    output_folder: str,
    trigger_options: TriggerOptions,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table, and return the table.

    ``transform`` converts updated aggregates into output rows, for example by joining static data.
    """
    spark = aggregates_df.sparkSession
    schema = transform(empty_table(spark, aggregates_df.schema)).schema
    table = KeyedTable(spark, output_folder, schema, key_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Force evaluation of a replayed batch; otherwise the state store does not advance.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_id, transform(batch_df))

    run_foreach_batch(aggregates_df, upsert_batch, output_folder, trigger_options)
    return table.read()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this block, unless already configured.

    RocksDB is used because per-account or per-rep state outgrows Spark's default on-heap store.
    The state partition count is fixed on the first run, so it is derived from the number of cores.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": max(sc.defaultParallelism, min_partitions),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
