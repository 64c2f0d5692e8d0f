"""What micro-batches stored, kept small by compaction.

Each micro-batch is a part of a versioned table, named after the batch. A replayed batch
replaces its own part, so it adds nothing, and readers see a batch as a whole or not at all.
Once many parts have piled up, they are merged into one. Rows can be laid out by observation
day; a reader that names days then opens the files of those days only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fareweather.sources.snapshots import NewFolder, load_parts, table_version

DAY = "day"
BATCH = "batch-"
MERGED = "merged-"

# Parts that may pile up before they are merged.
COMPACT_AT = 64


def _write(df: DataFrame, path: str, day_of: str | None) -> None:
    if day_of is None:
        df.write.parquet(path)
    else:
        df.withColumn(DAY, F.col(day_of).cast("date")).write.partitionBy(DAY).parquet(path)


def store_batch(df: DataFrame, root: str, batch_id: int, day_of: str | None = None) -> None:
    """Store a micro-batch's rows; ``day_of`` names the time by whose day they are laid out."""
    name, before = f"{BATCH}{batch_id}", table_version(df.sparkSession, root)
    with NewFolder(df.sparkSession, root) as new:
        _write(df, new.path, day_of)
        new.publish({name: ""}, {k: v for k, v in (before.parts if before else {}).items() if k != name})


def read_batches(
    spark: SparkSession, root: str, schema: StructType, days: Iterable[date] | None = None, without: int | None = None
) -> DataFrame:
    """Stored rows of all batches but ``without``; with ``days``, those laid out under these days."""
    found = table_version(spark, root)
    parts = {k: v for k, v in (found.parts if found else {}).items() if k != f"{BATCH}{without}"}
    if not parts:
        return spark.createDataFrame([], schema)
    # The files hold no column for the day; Spark reads it from the folder names.
    full = schema if days is None else StructType([*schema.fields, StructField(DAY, DateType())])
    rows = load_parts(spark.read.schema(full), root.rstrip("/"), parts)
    if days is not None:
        rows = rows.filter(F.col(DAY).isin(*days))
    return rows.select(*schema.fieldNames())


def compact_batches(
    spark: SparkSession,
    root: str,
    schema: StructType,
    merge: Callable[[DataFrame], DataFrame],
    before: int,
    day_of: str | None = None,
    at_least: int = COMPACT_AT,
) -> bool:
    """Merge the parts of all batches before ``before`` into one, if there are ``at_least`` so many.

    ``merge`` turns their rows into fewer rows that mean the same to every reader. The merged
    part takes their place in one step. The old folders stay for the table's owner to delete.
    """
    found = table_version(spark, root)
    old = {k: v for k, v in (found.parts if found else {}).items() if k.startswith(MERGED) or int(k.removeprefix(BATCH)) < before}
    if len(old) < max(at_least, 2):
        return False
    rows = load_parts(spark.read.schema(schema), root.rstrip("/"), old)
    merged = merge(rows.select(*schema.fieldNames()))
    if day_of is not None:
        merged = merged.repartition(F.col(day_of).cast("date"))  # one file a day
    with NewFolder(spark, root) as new:
        _write(merged, new.path, day_of)
        new.publish({f"{MERGED}{before}": ""}, {k: v for k, v in found.parts.items() if k not in old})
    return True
