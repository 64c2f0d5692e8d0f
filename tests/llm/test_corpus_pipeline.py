"""The corpus pipeline over odd rows, clashing column names and an empty table. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(n))


@pytest.mark.parametrize("clashing", [False, True])
def test_bad_texts_and_copies_go_and_all_others_are_packed(spark, tmp_path, clashing):
    plain = [(i, _prose(i), "en", None, None) for i in range(12)]
    copies = [(100 + i, _prose(i).upper(), None, "s", 1) for i in range(4)]
    toxic = [(200 + i, _prose(50 + i) + " nasty awful" * 3, "en", "s", 1) for i in range(40)]
    more = [(300 + i, _prose(100 + i), "en", "s", 1) for i in range(40)]
    odd = [(400, None, None, None, None), (401, "", None, None, None), (402, _prose(7, 30) + "\n" + _prose(7, 30), None, None, None)]
    long = [(403, _prose(8, 30_000), "en", "s", 1)]
    documents = spark.createDataFrame(plain + copies + toxic + more + odd + long, SCHEMA)
    if clashing:
        documents = documents.select("*", *(F.lit("x").alias(c) for c in ("id", "row", "fp", "root", "words", "cluster", "task", "n")))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(200 + i, 1) for i in range(30)] + [(300 + i, 0) for i in range(30)] + [(None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == {*range(12), *range(300, 340), 403}
    assert sum(r["n_words"] for r in rows if r["doc_id"] == 403) == 30_001


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
