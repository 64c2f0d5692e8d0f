"""Tables that change in one step, as a whole or part by part.

Each write goes to a data folder of its own. Only when it is complete does a new version, a
small file that lists the folders of all parts, appear under ``_versions``. Readers follow the
latest version, so they find a whole table at any moment, the old one or the new one, also if
a run dies midway. Earlier versions stay readable; their folders are left to the table's
owner to delete (``unused_folders``). A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "_versions"

# Data folders are named like partitions, so that several of them can be read as one table.
FOLDER, PART = "stored_in", "stored_part"


@dataclass(frozen=True)
class Version:
    """Version ``number`` of a table: data folders (below the table's path) by part name."""

    number: int
    parts: dict[str, str]


def _files(spark: SparkSession, path: str):
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def _version_files(spark: SparkSession, path: str) -> dict[int, str]:
    files, to_path = _files(spark, path)
    folder = to_path(f"{path}/{VERSIONS}")
    found = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return {int(name[:12]): name for name in found if name.endswith(".json") and not name.startswith((".", "_"))}


def table_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The latest version of the table at ``path``, or the one asked for; None if there is none."""
    path = path.rstrip("/")
    known = _version_files(spark, path)
    number = max(known, default=None) if number is None else number
    if number not in known:
        return None
    files, to_path = _files(spark, path)
    stream = files.open(to_path(f"{path}/{VERSIONS}/{known[number]}"))
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(number, json.loads(text))


def _publish(spark: SparkSession, path: str, parts: dict[str, str]) -> Version:
    number = max(_version_files(spark, path), default=0) + 1
    files, to_path = _files(spark, path)
    draft = to_path(f"{path}/{VERSIONS}/.{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(parts).encode()))
    finally:
        stream.close()
    # The file gets its name when it is complete, so no reader sees half of it.
    if not files.rename(draft, to_path(f"{path}/{VERSIONS}/{number:012d}.json")):
        raise OSError(f"cannot publish version {number} of {path}")
    return Version(number, parts)


class NewFolder:
    """A data folder that joins the table only by ``publish``; if that does not happen, it is removed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.table = spark, path.rstrip("/")
        self.name = f"{FOLDER}={uuid.uuid4().hex}"
        self.path, self.published = f"{self.table}/{self.name}", False

    def __enter__(self) -> NewFolder:
        return self

    def __exit__(self, *error: object) -> None:
        if not self.published:
            files, to_path = _files(self.spark, self.table)
            files.delete(to_path(self.path), True)

    def publish(self, parts: dict[str, str] | None = None, keep: dict[str, str] | None = None) -> Version:
        """Make the folder the table, beside the parts to ``keep``; ``parts`` may name it or subfolders of it."""
        own = {self.name: self.name} if parts is None else {k: f"{self.name}/{v}".rstrip("/") for k, v in parts.items()}
        version = _publish(self.spark, self.table, {**(keep or {}), **own})
        self.published = True
        return version


def load_parts(reader: DataFrameReader, path: str, parts: dict[str, str]) -> DataFrame:
    """The rows of some parts of the table at ``path``, without the columns that only name folders."""
    return reader.option("basePath", path).load([f"{path}/{folder}" for folder in parts.values()]).drop(FOLDER, PART)


def read_stored(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None, version: int | None = None
) -> DataFrame:
    """The table at ``path``: its latest version (or the one asked for), or plain files that have no versions."""
    path, found = path.rstrip("/"), table_version(spark, path, version)
    if found is None and version is not None:
        raise ValueError(f"{path} has no version {version}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if found is None:
        return reader.load(path)
    return load_parts(reader, path, found.parts)


def write_partitioned(
    df: DataFrame, path: str, columns: list[str], fmt: str = "parquet", mode: str = "errorifexists", open_files: int = 64
) -> None:
    """Write ``df`` with a folder for each value of ``columns``.

    By default a Spark task first sorts all its rows by folder, so that it needs one open file at
    a time. Here it keeps up to ``open_files`` open and writes rows as they come, which takes far
    less memory; only the rows of further folders are sorted.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, open_files)
    try:
        df.write.mode(mode).partitionBy(*columns).format(fmt).save(path)
    finally:
        conf.set(setting, before)


def replace_parts(df: DataFrame, path: str, part_col: str, names: DataFrame, fmt: str = "parquet") -> Version:
    """Replace the parts of a table that ``names`` lists by those of ``df``, all at once; other parts stay.

    A part is the rows with one value of ``part_col``, and ``names`` has that column too. A part
    listed there without rows in ``df`` is emptied. The names of all parts pass through
    Spark's driver, so a part should be a file or a month, not a row's key.
    """
    spark, key = df.sparkSession, F.sha2(F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit("")), 256)
    replaced = {r[0] for r in names.select(key).distinct().collect()}
    before = table_version(spark, path)
    keep = {k: v for k, v in (before.parts if before else {}).items() if k not in replaced}
    with NewFolder(spark, path) as new:
        write_partitioned(df.withColumn(PART, key), new.path, [PART], fmt)
        files, to_path = _files(spark, new.path)
        found = [s.getPath().getName() for s in files.listStatus(to_path(new.path)) if s.isDirectory()]
        parts = {name.partition("=")[2]: name for name in found if name.startswith(f"{PART}=")}
        if not parts and not keep:  # an empty table still has columns
            df.limit(0).write.format(fmt).save(f"{new.path}/{PART}=none")
            parts = {"": f"{PART}=none"}
        return new.publish(parts, keep)


def unused_folders(spark: SparkSession, path: str, keep_versions: int = 1) -> list[str]:
    """Paths of data folders that none of the latest ``keep_versions`` versions uses, for their owner to delete."""
    path = path.rstrip("/")
    numbers = sorted(_version_files(spark, path))[-keep_versions:]
    used = {folder for n in numbers for folder in table_version(spark, path, n).parts.values()}
    files, to_path = _files(spark, path)
    folders = [s.getPath().getName() for s in files.listStatus(to_path(path)) if s.isDirectory()]
    out = []
    for name in folders:
        below = [f"{name}/{s.getPath().getName()}" for s in files.listStatus(to_path(f"{path}/{name}")) if s.isDirectory()]
        parts = [b for b in below if b.startswith(f"{name}/{PART}=")] or [name]
        if name.startswith(f"{FOLDER}="):
            out += [f"{path}/{p}" for p in parts if p not in used and name not in used]
    return out
