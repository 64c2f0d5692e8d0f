"""Trip month scans and epoch conversion to a local wall clock."""

import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from fareweather.functions import epoch_seconds_to_timestamp
from fareweather.sources import scan_trip_months
from tests.builders import trips


def test_scan_reads_only_the_requested_months_and_names_the_file(spark, scratch):
    for month in (1, 2, 3, 4):
        rows = [{"tpep_pickup_datetime": datetime(2022, month, 5, 8), "tpep_dropoff_datetime": datetime(2022, month, 5, 8, 30),
                 "source_file": None}] * month
        trips(spark, rows).drop("source_file").coalesce(1).write.parquet(f"{scratch}/tmp{month}")
        part = [f for f in os.listdir(f"{scratch}/tmp{month}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/tmp{month}/{part}", f"{scratch}/yellow_tripdata_2022-{month:02d}.parquet")
    df = scan_trip_months(spark, scratch, 2022, months=(1, 2, 3))
    counts = {r[0]: r[1] for r in df.groupBy("source_file").count().collect()}
    assert counts == {
        "yellow_tripdata_2022-01.parquet": 1,
        "yellow_tripdata_2022-02.parquet": 2,
        "yellow_tripdata_2022-03.parquet": 3,
    }


def test_epoch_seconds_to_local_wall_clock(spark):
    df = spark.createDataFrame([(1675443600,)], "dt long")  # 2023-02-03 17:00 UTC
    row = df.select(
        epoch_seconds_to_timestamp("dt").alias("utc"), epoch_seconds_to_timestamp(F.col("dt"), "America/New_York").alias("ny")
    ).first()
    assert row["utc"] == datetime(2023, 2, 3, 17) and row["ny"] == datetime(2023, 2, 3, 12)


def test_work_dir_needs_a_shared_checkpoint_folder(spark):
    import pytest

    from fareweather.sources import work_dir

    class NoCheckpoint:
        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(RuntimeError):
        work_dir(NoCheckpoint(), "stream")
    a, b = work_dir(spark, "stream"), work_dir(spark, "stream")
    assert a != b and "/fareweather/stream-" in a
