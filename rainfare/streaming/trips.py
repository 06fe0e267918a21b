"""Keeping the trip tables current while trip records stream in.

Trip files landing in a folder are read as a stream. Each micro-batch is
handed to a ``TripStore``, which adds the records it doesn't hold yet: repeats,
in this or any earlier batch, are left out, and late records simply join an
older day. Because applying a batch is idempotent,
the stream's own checkpoint is enough for exactly-once results: after a stop,
the restarted query replays at most the unfinished batch, and replaying it
changes nothing that was already written.

The store keeps its state in a date-partitioned table of raw records rather than in the
streaming state store, so no state grows in executor memory with the stream
and nothing is evicted for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rainfare.plans.incremental import TripStore
from rainfare.schemas import TRIP_SCHEMA


def trip_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw trip records from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_trip_maintenance(
    stream: DataFrame,
    store: TripStore,
    checkpoint_location: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the query that adds each micro-batch to ``store``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs on a processing-time trigger of ``interval``.
    """

    def absorb(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.apply_trips(batch)

    writer = (
        stream.writeStream.foreachBatch(absorb)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
