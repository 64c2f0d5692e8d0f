"""Raw trip records and the payment-type lookup."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather.schemas import RAW_TRIP_SCHEMA

# Payment codes and their labels; any other code has no label.
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

TRIP_FILE_PATTERN = "yellow_tripdata_{year:04d}-{month:02d}.parquet"


def _as_declared(df: DataFrame, extra: list[str]) -> DataFrame:
    """The declared raw columns, cast where the file stores another type and NULL where it has none."""
    cols = []
    for field in RAW_TRIP_SCHEMA.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[field.name].dataType != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols, *extra)


def _stored_schema(spark: SparkSession, paths: list[str]) -> StructType | None:
    """The columns of all files at ``paths``, or None if some column has several types."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*paths).schema
    except (PySparkException, Py4JJavaError) as error:
        if "[CANNOT_MERGE_SCHEMAS]" not in str(error):
            raise
        return None


def files_by_schema(spark: SparkSession, paths: list[str], at_once: int = 32) -> list[tuple[StructType, list[str]]]:
    """Trip files grouped by the types they store; each group can be read in one scan.

    Mostly all files agree, which one job over their footers tells. If not, the footers are
    read file by file, ``at_once`` of them at a time.
    """
    schema = _stored_schema(spark, paths)
    if schema is not None:
        return [(schema, paths)]
    files = spark.read.schema(RAW_TRIP_SCHEMA).parquet(*paths).inputFiles()
    with ThreadPoolExecutor(at_once) as pool:
        schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
    groups: dict[frozenset, list[int]] = {}
    for i, found in enumerate(schemas):
        groups.setdefault(frozenset((f.name, f.dataType.json()) for f in found.fields), []).append(i)
    return [(schemas[of[0]], [files[i] for i in of]) for of in groups.values()]


def read_trips(
    spark: SparkSession, paths: str | Iterable[str], file_name_as_source: bool = False, row_key: bool = False
) -> DataFrame:
    """Read trip files, each with the types it stores, into the one declared raw schema.

    Files that store the same types are read in one scan. ``source_file`` comes from the data;
    with ``file_name_as_source`` it is filled from the name of the file each row was read from
    (for files that do not carry it). With ``row_key`` a ``source_row_id`` of file path and row
    position is added: unique and the same on every run over the same files.
    """
    frames = []
    for schema, files in files_by_schema(spark, [paths] if isinstance(paths, str) else list(paths)):
        df = spark.read.schema(schema).parquet(*files)
        if row_key:
            df = df.withColumn(
                "source_row_id",
                F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")),
            )
        if file_name_as_source:
            name = F.col("_metadata.file_name")
            df = df.withColumn("source_file", F.coalesce("source_file", name) if "source_file" in df.columns else name)
        frames.append(_as_declared(df, ["source_row_id"] if row_key else []))
    return reduce(DataFrame.unionAll, frames)


def scan_trip_months(
    spark: SparkSession,
    base_uri: str,
    year: int,
    months: Iterable[int] = (1, 2, 3),
    pattern: str = TRIP_FILE_PATTERN,
) -> DataFrame:
    """Read the monthly trip files of ``year`` (January-March by default) under ``base_uri``."""
    paths = [f"{base_uri.rstrip('/')}/{pattern.format(year=year, month=m)}" for m in months]
    return read_trips(spark, paths, file_name_as_source=True)


def payment_lookup(spark: SparkSession, view_name: str | None = "payment_types") -> DataFrame:
    """The six payment labels as a table, also published as a temporary view."""
    # A VALUES relation lives in the JVM: no Python worker is started to read it.
    rows = ", ".join(f"({code}L, '{label}')" for code, label in PAYMENT_TYPES)
    df = spark.sql(f"SELECT * FROM VALUES {rows} AS payment_types(payment_type_id, payment_type_desc)")
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df
