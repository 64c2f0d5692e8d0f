"""Trip and weather analytics on Spark.

The package turns raw metered taxi-trip records and hourly weather documents into a
validated fact table, a weather dimension, an enriched trip table and two marts, plus a
set of analyses and data-quality reports. Every job is a chain of DataFrame functions so
Catalyst sees one plan per output.

Layout:

* ``functions`` - column expressions (durations, buckets, categories, rounding).
* ``sources``   - readers for trip files, weather documents and landed weather files, and
  the writers that publish tables.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, sampling, joins,
  aggregates, quality checks, analyses).
* ``plans``     - end-to-end jobs and named queries over a folder of input tables.
* ``streaming`` - incremental loads with Structured Streaming.
* ``session``   - a SparkSession with the settings these jobs want at scale.

``python -m fareweather QUERY TABLES_DIR`` runs a named query from the command line.
"""

__version__ = "0.1.0"
