"""Several weather shapes at once, a tolerant folder scan, the watermark option and row keys.

All weather bodies here are made up for the tests.
"""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from fareweather.operators.weather import weather_from_shapes
from fareweather.schemas import WEATHER_DOC_OBJECT_SCHEMA, WEATHER_DOC_SCHEMA
from fareweather.sources import scan_json_declared
from fareweather.streaming.weather import start_weather_dedup_watermarked
from tests.builders import landing

T0 = 1675443600  # 2023-02-03 17:00:00 UTC


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_three_shapes_union_into_one_row_per_time(spark, scratch):
    os.makedirs(f"{scratch}/list")
    os.makedirs(f"{scratch}/object")
    os.makedirs(f"{scratch}/flat")
    _write(f"{scratch}/list/a.json", json.dumps({"weather": [{"main": "Rain"}], "main": {"temp": 1.0}, "dt": T0}) + "\n")
    _write(f"{scratch}/object/b.json", json.dumps({"weather": {"main": "Snow"}, "main": {"temp": -2.0}, "dt": T0 + 3600}) + "\n")
    _write(f"{scratch}/flat/c.json", json.dumps({"timestamp": "2023-02-03 17:00:00", "temp": 9.0, "weather_main": "Clear"}) + "\n"
           + json.dumps({"timestamp": "2023-02-03 19:00:00", "temp": 3.0, "weather_main": "Clear"}) + "\n")
    lists = scan_json_declared(spark, f"{scratch}/list", WEATHER_DOC_SCHEMA)
    objects = scan_json_declared(spark, f"{scratch}/object", WEATHER_DOC_OBJECT_SCHEMA)
    flat = spark.read.json(f"{scratch}/flat").withColumn("landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    rows = {r["timestamp"]: r for r in weather_from_shapes(lists, objects, flat).collect()}
    assert len(rows) == 3
    assert rows[datetime(2023, 2, 3, 18)]["weather_category"] == "Snowy"
    assert rows[datetime(2023, 2, 3, 19)]["temperature"] == 3.0


def test_watermark_option_drops_repeats(spark, scratch):
    def body(dt, cond):
        return json.dumps({"weather": [{"main": cond}], "main": {"temp": 1.0}, "dt": dt})

    src = f"{scratch}/src"
    landing(spark, [("a", datetime(2024, 1, 1), 1, body(T0, "Rain")), ("b", datetime(2024, 1, 1, 0, 1), 1, body(T0, "Rain")),
                    ("c", datetime(2024, 1, 1, 0, 2), 1, body(T0 + 3600, "Clear"))]).write.parquet(src)
    q = start_weather_dedup_watermarked(spark, src, f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == 2 and got.select("timestamp").distinct().count() == 2
