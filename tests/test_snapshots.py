"""Tables that change in one step: whole replacement, parts, appends and runs that die midway."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fareweather.sources import (
    append_table,
    read_if_exists,
    read_stored,
    replace_parts,
    replace_table,
    scan_warehouse_table,
    table_version,
    unused_folders,
)
from fareweather.sources.snapshots import NewFolder, write_partitioned


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_readers_follow_the_latest_complete_version(spark, scratch):
    path = f"{scratch}/t"
    assert read_if_exists(spark, path) is None and table_version(spark, path) is None
    assert replace_table(spark.range(3), path)
    old = read_stored(spark, path)
    assert replace_table(spark.range(5), path)
    assert _ids(old) == [0, 1, 2]  # a reader that has begun keeps its version
    assert _ids(scan_warehouse_table(spark, "t", path)) == [0, 1, 2, 3, 4]
    assert _ids(read_stored(spark, path, version=1)) == [0, 1, 2]
    assert append_table(spark.range(7, 9), path)
    assert _ids(read_stored(spark, path)) == [0, 1, 2, 3, 4, 7, 8] and table_version(spark, path).number == 3
    with pytest.raises(ValueError, match="no version 9"):
        read_stored(spark, path, version=9)


def test_a_run_that_dies_midway_leaves_the_table(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.range(3), path)
    # Rows written by a run that ended before it published them, and a half-written version file.
    spark.range(100).write.parquet(f"{path}/stored_in=dead")
    with open(f"{path}/_versions/.half", "w") as half:
        half.write('{"stored_in=de')
    assert _ids(read_stored(spark, path)) == [0, 1, 2]
    with pytest.raises(RuntimeError), NewFolder(spark, path) as new:
        spark.range(9).write.parquet(new.path)
        raise RuntimeError
    assert _ids(read_stored(spark, path)) == [0, 1, 2] and not os.path.exists(new.path)
    assert [os.path.basename(p) for p in unused_folders(spark, path)] == ["stored_in=dead"]


def test_parts_are_replaced_together_and_alone(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b / c"), (4, None), (5, "")], "id long, file string")
    replace_parts(rows, path, "file", rows)
    assert sorted(map(tuple, read_stored(spark, path).collect())) == sorted(map(tuple, rows.collect()))
    again = spark.createDataFrame([(9, "a"), (8, "new")], "id long, file string")
    # "b / c" was delivered again, too, but none of its rows is valid any more.
    names = spark.createDataFrame([("a",), ("new",), ("b / c",)], "file string")
    for _ in range(2):  # a repeated delivery changes nothing
        replace_parts(again, path, "file", names)
        assert _ids(read_stored(spark, path)) == [4, 5, 8, 9]
    assert len(unused_folders(spark, path, keep_versions=10)) == 0
    unused = unused_folders(spark, path)
    assert len(unused) == 4 and all(os.path.isdir(p) for p in unused)


def test_a_table_may_lose_all_its_rows(spark, scratch):
    rows = spark.range(3).withColumn("file", F.lit("a"))
    replace_parts(rows, f"{scratch}/t", "file", rows)
    replace_parts(rows.limit(0), f"{scratch}/t", "file", rows)
    assert read_stored(spark, f"{scratch}/t").columns == ["id", "file"] and read_stored(spark, f"{scratch}/t").count() == 0
    replace_parts(rows, f"{scratch}/t", "file", rows)
    assert read_stored(spark, f"{scratch}/t").count() == 3


def test_partitioned_writes_need_no_sort_of_all_rows(spark, scratch, monkeypatch):
    setting, during, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save

    def noted(writer, *args, **kwargs):
        during.append(int(spark.conf.get(setting)))
        return save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    before = spark.conf.get(setting)
    df = spark.range(0, 1000, 1, 3).selectExpr("id", "id % 7 AS part")
    replace_parts(df, f"{scratch}/parts", "part", df.select("part"))
    replace_table(df, f"{scratch}/table", partition_by=["part"])
    assert len(during) == 2 and min(during) >= 7
    write_partitioned(df, f"{scratch}/few", ["part"], open_files=2)  # more folders than open files
    assert spark.conf.get(setting) == before
    stored = [read_stored(spark, f"{scratch}/{name}") for name in ("parts", "table", "few")]
    for rows in stored:
        assert sorted(map(tuple, rows.select("id", "part").collect())) == [(i, i % 7) for i in range(1000)]
