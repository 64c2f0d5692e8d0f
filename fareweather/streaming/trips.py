"""Trip files arriving as a stream -> stored fact rows, the same rows as the batch load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareweather.config import TripRules
from fareweather.operators.trips import fact_trips
from fareweather.schemas import FACT_SCHEMA, RAW_TRIP_SCHEMA
from fareweather.sources import read_trips
from fareweather.streaming.batches import COMPACT_AT, compact_batches, read_batches, store_batch


def start_on_trip_files(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    take: Callable[[DataFrame, int], None],
    rules: TripRules = TripRules(),
    max_files_per_trigger: int | None = 12,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start giving the fact rows of arriving Parquet trip files to ``take``, with the batch's number.

    The stream itself carries only the files' paths; each batch is then read like any other
    trip files, so months may store different number types. A backlog is taken at most
    ``max_files_per_trigger`` monthly files at a time (a year by default).
    """

    def on_paths(batch: DataFrame, batch_id: int) -> None:
        paths = [row[0] for row in batch.select("path").collect()]
        raw = read_trips(spark, paths) if paths else spark.createDataFrame([], RAW_TRIP_SCHEMA)
        take(fact_trips(raw, rules), batch_id)

    # Files may arrive long after newer ones; none is too old to be read. Their content is not read here.
    reader = spark.readStream.format("binaryFile").option("maxFileAge", "36500d")
    reader = reader.schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.load(source).select("path").writeStream.foreachBatch(on_paths).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def start_trip_stream(
    spark: SparkSession, source: str, fact_path: str, checkpoint: str, rules: TripRules = TripRules(),
    compact_at: int = COMPACT_AT, **kwargs,
) -> StreamingQuery:
    """Start the stream: new Parquet trip files under ``source`` -> rows added to the table at ``fact_path``.

    The transform is row-local (the payment lookup is a broadcast of six rows), so the stream
    holds no state. A repeated batch replaces its own rows, so restarts neither lose nor repeat
    any. Further arguments are those of ``start_on_trip_files``.
    """

    def take(fact: DataFrame, batch_id: int) -> None:
        compact_batches(spark, fact_path, FACT_SCHEMA, lambda rows: rows, batch_id, at_least=compact_at)
        store_batch(fact, fact_path, batch_id)

    return start_on_trip_files(spark, source, checkpoint, take, rules, **kwargs)


def run_trip_stream(spark: SparkSession, source: str, fact_path: str, checkpoint: str, **kwargs) -> None:
    """Process every file not yet handled, then stop."""
    q = start_trip_stream(spark, source, fact_path, checkpoint, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_streamed_trips(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact rows that the stream has stored."""
    return read_batches(spark, fact_path, FACT_SCHEMA)
