"""Prepares a text corpus for training: drops toxic and ill-formed texts and near copies, then packs the rest.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last keep
the columns of the documents. ``run`` applies them in order to the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareweather.llm import packing, repetition, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labels table does not find toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity.reject_toxic(docs, toxicity.train(docs, labels))


def drop_ill_formed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves too much."""
    return repetition.keep_well_formed(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences."""
    return packing.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_ill_formed),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the checkpoint folder and read again."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}-{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
