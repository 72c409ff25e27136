"""Read files as a stream and write each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from churnkeel.functions.sql import ddl
from churnkeel.schema import Schema
from churnkeel.session import STREAM_OPTIONS, scratch_scope, session_options
from churnkeel.sources import files
from churnkeel.sources.store import VersionStore


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default it processes all available data and then stops."""

    files_per_batch: int | None = None
    # Processing-time interval, such as "1 minute". If set, the query keeps running and polls for new files.
    every: str | None = None


AVAILABLE_NOW = Pace()


def create_stream_reader(spark: SparkSession, trigger_config: Pace) -> DataStreamReader:
    return spark.readStream.options(
        **(
            {"maxFilesPerTrigger": trigger_config.files_per_batch}
            if trigger_config.files_per_batch
            else {}
        )
    )


def read_stream(
    spark: SparkSession, path: str, schema: Schema, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet folder or single file as a stream with the given schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"nothing to stream at {path}")
    if not files.is_folder(spark, path):
        # The file source only accepts folders and glob patterns, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_stream_reader(spark, trigger_config).schema(ddl(schema)).parquet(path)


def run_stream(
    stream_df: DataFrame,
    table: VersionStore,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str,
    trigger_config: Pace,
) -> None:
    """Pass each micro-batch to ``write_batch``, which must commit to ``table`` under the given label.

    On restart, Spark replays the last micro-batch; its label shows whether it was already committed.
    The checkpoint is stored inside the table's folder so the two cannot be separated by accident.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if table.has(label):
            # The batch must still run, or Spark would not commit its state updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                write_batch(batch_df, label)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.root}/_checkpoint"
    )
    with session_options(table.spark, STREAM_OPTIONS):
        query = writer.foreachBatch(write_once).trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
