"""Weather documents: declared or inferred JSON scans, and landed files kept as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareweather.schemas import LANDING_SCHEMA, WEATHER_DOC_SCHEMA, WEATHER_DOCS_TABLE_SCHEMA


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_name")).withColumn(
        "landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    )


def scan_json_declared(spark: SparkSession, path: str, schema: StructType = WEATHER_DOC_SCHEMA) -> DataFrame:
    """Read one-document-per-line JSON files with a declared nested schema (no inference pass)."""
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    return _with_file_metadata(df)


def scan_json_inferred(
    spark: SparkSession, path: str, multi_line: bool = False, sampling_ratio: float = 1.0
) -> DataFrame:
    """Read JSON files and let Spark infer the schema across all of them.

    Inference costs an extra pass over the input; on very large landing zones lower
    ``sampling_ratio`` so inference reads only a fraction of the records (fields seen
    in no sampled record are then missing), or prefer ``scan_json_declared`` when the
    shape is known. Lines that do not parse land in ``_corrupt_record``.
    """
    df = (
        spark.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("multiLine", multi_line)
        .option("samplingRatio", sampling_ratio)
        .json(path)
    )
    return _with_file_metadata(df)


def read_weather_docs(spark: SparkSession, path: str) -> DataFrame:
    """Fetched weather documents stored as a Parquet table with delivery metadata."""
    return spark.read.schema(WEATHER_DOCS_TABLE_SCHEMA).parquet(path)


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed weather files stored as rows of (object_key, landed_at, run_id, body)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_landing_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Read a landing folder of JSON files, one row per file, in the landing-table shape.

    Each file is read whole, so pretty-printed documents and broken uploads both arrive as
    one ``body``; the loaders then parse or quarantine them. ``landed_at`` is the file's
    modification time and ``object_key`` its path.
    """
    df = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("long").alias("run_id"),
        F.col("value").alias("body"),
    )
