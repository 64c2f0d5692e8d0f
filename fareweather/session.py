"""A SparkSession configured for the jobs in this package.

Settings that matter at scale: adaptive execution (runtime broadcast decisions,
partition coalescing and skew-join splitting), a target shuffle-partition size so
partitions fit executor memory, a bounded file split size, and a fixed UTC session zone
for anything that reads file times. Cluster-level settings (executors, memory, the
shared ``spark.checkpoint.dir``) come from the submitting environment.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def build_session(app_name: str = "fareweather", master: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session with the recommended settings (``overrides`` win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
