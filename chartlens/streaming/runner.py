"""Helpers for reading tables as streams and running streaming queries over all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartlens.core.scratch import frees_scratch
from chartlens.core.storage import Location
from chartlens.plans.workspace import Workspace
from chartlens.schemas import TABLES


def read_stream(
    source: Location, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream. Each batch includes all new files unless ``files_per_batch`` is set."""
    reader = source.spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(source.path)


def read_table_stream(
    workspace: Workspace, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from the data directory as a stream."""
    workspace.require(name)
    source = workspace.data / f"{name}.parquet"
    if not source.is_folder():
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        source = workspace.data / f"{{{name}.parquet}}"
    return read_stream(source, TABLES[name].ddl, files_per_batch)


def catch_up(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run the named stream from its checkpoint and block until ``process_batch`` has handled all pending batches."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(frees_scratch(process_batch))
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", (workspace.output / "checkpoints" / name).path
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def quarantine(
    workspace: Workspace, name: str, invalid_df: DataFrame, batch_id: int
) -> None:
    """Write invalid rows to a per-batch quarantine partition, which is overwritten if the batch is replayed."""
    invalid_df.write.mode("overwrite").parquet(
        (workspace.output / "quarantine" / name / f"batch={batch_id}").path
    )
