"""Run a streaming query with ``foreachBatch``, checkpointing in its output folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shopwright.sources.folder import Folder


def run_stream(
    stream: DataFrame,
    output_folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID until the query ends or is stopped.

    On restart Spark may replay the last micro-batch with the same ID, so ``process_batch`` must be
    idempotent. A streaming aggregation emits only the groups that changed.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (output_folder / "progress").path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
