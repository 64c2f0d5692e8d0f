"""Tables stored as ``<folder>/<name>.parquet`` and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareweather.sources.snapshots import read_stored


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table, with a declared schema when given (no footer inference)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def scan_warehouse_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Read a published table by catalog name, or by its location when given."""
    if location is not None:
        return read_stored(spark, location)
    return spark.table(name)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory),
    which on a cluster names shared storage that every executor can reach. It is never a
    machine-local temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{base.rstrip('/')}/fareweather/{purpose}-{uuid.uuid4().hex}"
