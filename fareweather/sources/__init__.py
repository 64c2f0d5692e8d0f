"""Readers for the raw inputs and warehouse tables, and the writers that publish tables."""

from fareweather.sources.sinks import (
    append_new_keys,
    append_table,
    conform,
    materialize_table,
    materialize_view,
    read_if_exists,
    replace_table,
    write_jdbc,
)
from fareweather.sources.snapshots import read_stored, replace_parts, table_version, unused_folders
from fareweather.sources.tables import read_table, scan_warehouse_table, table_path, work_dir
from fareweather.sources.trips import payment_lookup, read_trips, scan_trip_months
from fareweather.sources.weather import (
    read_landing_files,
    read_landing_table,
    read_weather_docs,
    scan_json_declared,
    scan_json_inferred,
)

__all__ = [
    "append_new_keys",
    "append_table",
    "conform",
    "materialize_table",
    "materialize_view",
    "payment_lookup",
    "read_if_exists",
    "read_landing_files",
    "read_landing_table",
    "read_stored",
    "read_table",
    "read_trips",
    "read_weather_docs",
    "replace_parts",
    "replace_table",
    "scan_json_declared",
    "scan_json_inferred",
    "scan_trip_months",
    "scan_warehouse_table",
    "table_path",
    "table_version",
    "unused_folders",
    "work_dir",
    "write_jdbc",
]
