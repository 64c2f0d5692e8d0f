"""Publishing tables: append, replace, named views and rebuilt tables.

An empty run never wipes a table, a failed one leaves the old table in place, and errors
are raised.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from fareweather.sources.snapshots import NewFolder, read_stored, table_version, write_partitioned

log = logging.getLogger(__name__)


def conform(
    df: DataFrame, schema: StructType, comments: dict[str, str] | None = None, extra: list[str] | None = None
) -> DataFrame:
    """Select, order and cast columns to ``schema``, attaching column comments.

    ``extra`` columns (a key, say) are kept unchanged in front.
    """
    comments = comments or {}
    cols = [F.col(c) for c in extra or []]
    for field in schema.fields:
        meta = {"comment": comments[field.name]} if field.name in comments else None
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name, metadata=meta))
    return df.select(*cols)


def _write(df: DataFrame, path: str, mode: str, fmt: str, partition_by: list[str] | None) -> None:
    if partition_by:
        write_partitioned(df, path, partition_by, fmt, mode)
    else:
        df.write.mode(mode).format(fmt).save(path)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    rows = Observation()
    return df.observe(rows, F.count(F.lit(1)).alias("rows")), rows


def append_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> bool:
    """Append rows to the table at ``path``; returns False if there were none.

    A table with versions gets a new one that holds the old rows and the new ones.
    """
    df, rows = _counted(df)
    before = table_version(df.sparkSession, path)
    if before is None:
        _write(df, path, "append", fmt, partition_by)
    else:
        with NewFolder(df.sparkSession, path) as new:
            _write(df, new.path, "errorifexists", fmt, partition_by)
            if rows.get["rows"]:
                new.publish(keep=before.parts)
    if not rows.get["rows"]:
        log.warning("no rows to append to %s", path)
        return False
    return True


def replace_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, skip_empty: bool = True
) -> bool:
    """Replace the table at ``path`` in full; a rerun leaves the same table.

    The new rows become the table's latest version in one step after the whole write has
    succeeded (see ``snapshots``), so readers always find a whole table, a failed run leaves
    the old one, and ``df`` may read the table that it replaces. Read it with ``read_stored``.
    With no rows the table stays, unless ``skip_empty`` is off.
    """
    df, rows = _counted(df)
    with NewFolder(df.sparkSession, path) as new:
        _write(df, new.path, "errorifexists", fmt, partition_by)
        if skip_empty and not rows.get["rows"]:
            log.warning("no rows to load into %s; table left unchanged", path)
            return False
        new.publish()
    return True


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is nothing yet. Any other problem is raised."""
    try:
        return read_stored(spark, path, fmt, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new_keys(df: DataFrame, path: str, key: list[str], fmt: str = "parquet") -> bool:
    """Append only rows whose ``key`` the table at ``path`` does not hold yet.

    A rerun, or a reload of the same input, appends nothing. The existing keys are read
    in the same job (a left anti-join), so no key set passes through the driver.
    """
    existing = read_if_exists(df.sparkSession, path, fmt)
    new = df if existing is None else df.join(existing.select(*key), key, "left_anti")
    return append_table(new, path, fmt)


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None
) -> bool:
    """Append to, or replace (truncate and reload, keeping the definition), a JDBC table."""
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    # Kept for both the test and the write, so that the rows are computed once.
    df = df.persist(StorageLevel.DISK_ONLY)
    try:
        if df.isEmpty():
            log.warning("no rows for %s; table left unchanged", table)
            return False
        _write_rows(df, url, table, mode, properties)
    finally:
        df.unpersist()
    return True


def _write_rows(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str] | None) -> None:
    props = dict(properties or {})
    writer = df.write
    if mode == "replace":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, mode="overwrite" if mode == "replace" else "append", properties=props)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under a name as a temporary view (kept lazy)."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild a table in full from a query and return a reader over the stored rows."""
    replace_table(df, path, fmt, skip_empty=False)
    return read_stored(df.sparkSession, path, fmt)
