"""Helpers for starting streaming jobs. Each job returns a configured writer, and the caller chooses the trigger."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def catch_up(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str = "1 minute"
) -> StreamingQuery:
    """Start the query in the background, polling for new data at the given interval."""
    return writer.trigger(processingTime=trigger_interval).start(
        checkpointLocation=checkpoint_path
    )
