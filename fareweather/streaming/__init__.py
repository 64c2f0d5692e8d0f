"""Incremental loads with Structured Streaming.

Sources are folders of arriving files (or a glob); each run picks up only files it has
not handled, recorded in the checkpoint, so a stop and restart neither loses nor repeats
a file. Every micro-batch is a part of the stored table and replaces itself on a replay, so
a repeated batch adds nothing.
"""

from fareweather.streaming.cube import read_trip_cube, run_trip_cube, start_trip_cube
from fareweather.streaming.hours import read_trip_weather_hours, run_trip_weather_hours, start_trip_hours
from fareweather.streaming.trips import read_streamed_trips, run_trip_stream, start_trip_stream
from fareweather.streaming.weather import (
    grown_dimension,
    read_ingested,
    read_quarantine,
    read_sink_appended,
    run_weather_ingest,
    run_weather_sink,
    start_weather_dedup_watermarked,
    start_weather_ingest,
    start_weather_sink,
)

__all__ = [
    "grown_dimension",
    "read_ingested",
    "read_quarantine",
    "read_sink_appended",
    "read_streamed_trips",
    "read_trip_cube",
    "read_trip_weather_hours",
    "run_trip_cube",
    "run_trip_stream",
    "run_trip_weather_hours",
    "run_weather_ingest",
    "run_weather_sink",
    "start_weather_dedup_watermarked",
    "start_trip_cube",
    "start_trip_hours",
    "start_trip_stream",
    "start_weather_ingest",
    "start_weather_sink",
]
