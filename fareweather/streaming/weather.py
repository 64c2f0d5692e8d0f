"""Landed weather files arriving as a stream.

``start_weather_ingest`` keeps one reading per observation time across all runs: the
first landed reading wins however late a repeat arrives, bad files go to a quarantine
side table, and no reading is dropped for lateness. No watermark is used, because
history is back-filled long after it happened; instead each micro-batch is compared
with what earlier batches stored for the same days, so the stream keeps no state. Stored
readings are laid out by observation day and merged from time to time.

``start_weather_sink`` merges the readings into an existing weather dimension, appending
only observation times it does not hold yet, each with a new unique id. Bad files go to a
quarantine side table here, too.

``start_weather_dedup_watermarked`` is the opt-in alternative for live feeds, which keeps
de-duplication state within a watermark and drops readings older than it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from fareweather.config import WeatherRules
from fareweather.operators.weather import (
    FLAT_FIELDS,
    LANDING_ORDER,
    categorise,
    keep_first,
    parse_landing,
    to_dimension,
    weather_id,
)
from fareweather.schemas import DIM_WEATHER_SCHEMA, LANDING_SCHEMA, WEATHER_COLUMNS
from fareweather.streaming.batches import COMPACT_AT, compact_batches, read_batches, store_batch

# Landed weather files are small; a backlog is taken in batches of at most this many.
DEFAULT_FILES_PER_TRIGGER = 10_000

_ORDER_FIELDS = [f for f in LANDING_SCHEMA.fields if f.name in LANDING_ORDER]
INGEST_SCHEMA = StructType(
    sorted(_ORDER_FIELDS, key=lambda f: LANDING_ORDER.index(f.name))
    + DIM_WEATHER_SCHEMA.fields
)
APPENDED_SCHEMA = StructType([StructField("id", LongType(), True)] + INGEST_SCHEMA.fields)
QUARANTINE_SCHEMA = StructType(LANDING_SCHEMA.fields + [StructField("reason", StringType(), True)])


def _landing_stream(spark: SparkSession, source: str, fmt: str, max_files_per_trigger: int | None) -> DataFrame:
    # Files may arrive long after newer ones; none is too old to be read.
    reader = spark.readStream.schema(LANDING_SCHEMA).format(fmt).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _split(parsed: DataFrame, rules: WeatherRules) -> tuple[DataFrame, DataFrame]:
    bad = parsed.filter(~F.col("_loadable")).select("object_key", "landed_at", "run_id", "body", "reason")
    good = parsed.filter(F.col("_loadable")).select(*LANDING_ORDER, "timestamp", *FLAT_FIELDS)
    first = keep_first(good, "timestamp", list(LANDING_ORDER))
    return to_dimension(categorise(first, rules), keep=LANDING_ORDER), bad


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in LANDING_ORDER])


def _landed_before(cand: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose observation time is not stored yet, or only by a reading that landed later."""
    held = (
        stored.join(cand.select("timestamp"), "timestamp", "left_semi")
        .groupBy("timestamp")
        .agg(F.min(_order_key()).alias("_held"))
    )
    return cand.join(held, "timestamp", "left").filter(F.col("_held").isNull() | (_order_key() < F.col("_held")))


def _first_landed(rows: DataFrame) -> DataFrame:
    """One stored row per observation time, columns as before."""
    return keep_first(rows, "timestamp", list(LANDING_ORDER)).select(*rows.columns)


def _days(rows: DataFrame) -> list[date]:
    # At most one per reading of the batch, which the files per trigger bound.
    return [r[0] for r in rows.select(F.col("timestamp").cast("date")).distinct().collect()]


def _store_readings(
    parsed: DataFrame, batch_id: int, target: str, schema: StructType, quarantine: str, dimension: DataFrame | None,
    rules: WeatherRules, compact_at: int,
) -> None:
    """Store the batch's bad files, and its readings that come before those stored for their time.

    Times that ``dimension`` holds are left out. Of both, only the batch's own days are read.
    """
    spark = parsed.sparkSession
    new, bad = _split(parsed, rules)
    store_batch(bad, quarantine, batch_id)
    compact_batches(spark, target, schema, _first_landed, batch_id, "timestamp", compact_at)
    compact_batches(spark, quarantine, QUARANTINE_SCHEMA, lambda rows: rows, batch_id, None, compact_at)
    days = _days(new)
    if dimension is not None and days:
        span = F.col("timestamp").between(F.lit(min(days)).cast("timestamp_ntz"), F.lit(max(days) + timedelta(1)).cast("timestamp_ntz"))
        new = new.join(dimension.filter(span).select("timestamp"), "timestamp", "left_anti")
    new = _landed_before(new, read_batches(spark, target, schema, days, without=batch_id))
    new = new.withColumn("id", weather_id())
    store_batch(new.select(*schema.fieldNames()), target, batch_id, "timestamp")


def take_batch(
    batch: DataFrame, batch_id: int, target: str, quarantine: str, dimension: DataFrame | None = None,
    rules: WeatherRules = WeatherRules(), compact_at: int = COMPACT_AT,
) -> None:
    """Take in one micro-batch of landed files; a repeated batch changes nothing.

    With ``dimension`` its observation times count as stored, and new readings get an id.
    """
    schema = INGEST_SCHEMA if dimension is None else APPENDED_SCHEMA
    # Two outputs read the batch: parse it once and keep it for both (a micro-batch is
    # bounded by the files-per-trigger cap).
    parsed = parse_landing(batch, rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _store_readings(parsed, batch_id, target, schema, quarantine, dimension, rules, compact_at)
    finally:
        parsed.unpersist()


def start_weather_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    rules: WeatherRules = WeatherRules(),
    source_format: str = "parquet",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    compact_at: int = COMPACT_AT,
) -> StreamingQuery:
    """Start ingesting landed weather files (rows of object_key, landed_at, run_id, body)."""
    stream = _landing_stream(spark, source, source_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: take_batch(df, bid, target, quarantine, None, rules, compact_at)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested weather: one row per observation time, the first landed reading."""
    return _first_landed(read_batches(spark, target, INGEST_SCHEMA)).select(*WEATHER_COLUMNS)


def run_weather_ingest(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, **kwargs) -> None:
    """Ingest every landed file not yet handled, then stop."""
    q = start_weather_ingest(spark, source, target, quarantine, checkpoint, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def start_weather_sink(
    spark: SparkSession,
    source: str,
    dimension: DataFrame,
    appended: str,
    checkpoint: str,
    rules: WeatherRules = WeatherRules(),
    source_format: str = "parquet",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    quarantine: str | None = None,
    compact_at: int = COMPACT_AT,
) -> StreamingQuery:
    """Start merging landed weather into ``dimension``; new rows go to ``appended``.

    ``dimension`` (id plus the nine weather columns) is read, never modified. Of several
    readings of a time the first landed one counts, whichever batches brought them. Files
    that cannot be loaded go to ``quarantine``, by default ``<appended>-quarantine``.
    """
    bad = quarantine or f"{appended.rstrip('/')}-quarantine"
    stream = _landing_stream(spark, source, source_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: take_batch(df, bid, appended, bad, dimension, rules, compact_at)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Landed files that a stream set aside, with their reason."""
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA)


def read_sink_appended(spark: SparkSession, appended: str, with_id: bool = False) -> DataFrame:
    """Rows the sink appended to the dimension."""
    first = _first_landed(read_batches(spark, appended, APPENDED_SCHEMA))
    return first.select("id", *WEATHER_COLUMNS) if with_id else first.select(*WEATHER_COLUMNS)


def grown_dimension(spark: SparkSession, dimension: DataFrame, appended: str) -> DataFrame:
    """``dimension`` with the rows that the sink appended to it, ids included; marts are built from this."""
    return dimension.select("id", *WEATHER_COLUMNS).unionByName(read_sink_appended(spark, appended, with_id=True))


def run_weather_sink(spark: SparkSession, source: str, dimension: DataFrame, appended: str, checkpoint: str, **kwargs) -> None:
    """Merge every landed file not yet handled, then stop."""
    q = start_weather_sink(spark, source, dimension, appended, checkpoint, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def start_weather_dedup_watermarked(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    watermark: str = "2 days",
    rules: WeatherRules = WeatherRules(),
    source_format: str = "parquet",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Opt-in alternative for live feeds: de-duplicate in stream state within a watermark.

    The first reading of each observation time that arrives is kept; repeats arriving
    within ``watermark`` of the latest event time seen are dropped from state, and
    readings older than the watermark are dropped entirely. Back-filled history would
    be lost that way, which is why ``start_weather_ingest`` is the default. Unloadable
    files are simply skipped here.
    """
    stream = _landing_stream(spark, source, source_format, max_files_per_trigger)
    good = parse_landing(stream, rules).filter(F.col("_loadable"))
    dim = to_dimension(categorise(good, rules))
    # Watermarks need a zoned event-time column; the NTZ value is only used for ordering.
    deduped = (
        dim.withColumn("_event_time", F.col("timestamp").cast("timestamp"))
        .withWatermark("_event_time", watermark)
        .dropDuplicatesWithinWatermark(["timestamp"])
        .drop("_event_time")
    )
    writer = deduped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)
