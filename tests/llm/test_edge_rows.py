"""Every corpus query over NULLs, repeated rows, ties, a very long text, clashing column names and empty tables.

All texts, addresses and vectors are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from fareweather.llm import queries

LONG = " ".join(f"word{i % 5003} goes on {i}" for i in range(60_000))
TEXTS = [None, "", " \n\t ", "one", "a small text about trains and boats", "a small text about trains and boats", LONG, "é世\U0001f600 \x00 end"]
# Names that operators use inside; as further columns of the tables they must change nothing.
CLASHING = ["id", "row", "key", "fp", "root", "hash", "component", "cluster", "node", "unit", "word", "host", "path", "task", "n", "text_hash"]
TABLES = {
    "documents": ("doc_id long, text string, lang string, source string, n_chars long",
                  [(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None, None)] * 2),
    "labels": ("doc_id long, quality int, toxic int", [(4, 1, 0), (5, None, None), (6, 0, 1), (6, 0, 1), (None, 1, 1)]),
    "embeddings": ("vec_id long, embedding array<float>, label int",
                   [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, None, 1), (4, [0.0, 0.0], 1),
                    (5, [None, 1.0], 1), (6, [float("nan"), 1.0], 1), (7, [], 1), (None, [0.0, 1.0], 1)]),
    "pages": ("page_id long, url string, html string",
              [(1, None, None), (2, "", ""), (3, "no address", "<p>x</p>"), (4, "HTTP://A.example.ORG/es/1?x", None),
               (4, "HTTP://A.example.ORG/es/1?x", None), (None, "http://", "<b>")]),
}
SOURCES = {
    "text_quality": "documents", "near_duplicate_documents": "documents", "packed_sequences": "documents",
    "toxicity_scores": "documents", "license_notices": "documents", "document_languages": "documents",
    "document_likelihoods": "documents", "encoded_documents": "documents", "near_duplicate_vectors": "embeddings",
    "page_verdicts": "pages", "personal_data_spans": "documents",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        table = spark.createDataFrame(rows, schema)
        table.write.parquet(f"{root}/odd/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
        table.select("*", *(F.lit("x").alias(c) for c in CLASHING)).write.parquet(f"{root}/clashing/{name}.parquet")
    return str(root)


def _run(spark, name, folder):
    if name == "encoded_documents" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs tokenizer files")
    return getattr(queries, name)(spark, folder)


@pytest.mark.parametrize("name", SOURCES)
def test_every_row_is_answered_whatever_it_holds(spark, folders, name):
    odd = _run(spark, name, f"{folders}/odd")
    rows = odd.collect()
    key = odd.columns[0]
    expected = [r[0] for r in TABLES[SOURCES[name]][1]]
    found = [r[key] for r in rows if name != "packed_sequences" or r["piece"] == 0]
    assert sorted(found, key=str) == sorted(expected, key=str)
    clashing = _run(spark, name, f"{folders}/clashing")
    assert clashing.schema == odd.schema
    if name not in ("packed_sequences", "document_likelihoods"):  # these number or add up by place in the files
        assert sorted(map(str, clashing.collect())) == sorted(map(str, rows))
    empty = _run(spark, name, f"{folders}/empty")
    assert empty.schema == odd.schema and empty.count() == 0


def _by_id(frame):
    return {r[0]: r for r in frame.collect()}


def test_texts_without_words_have_defined_results(spark, folders):
    odd = f"{folders}/odd"
    quality, copies = _by_id(queries.text_quality(spark, odd)), _by_id(queries.near_duplicate_documents(spark, odd))
    notices, languages = _by_id(queries.license_notices(spark, odd)), _by_id(queries.document_languages(spark, odd))
    scores = _by_id(queries.toxicity_scores(spark, odd))
    for i in (0, 1, 2):
        assert quality[i]["n_words"] == 0 and quality[i]["base_failed"] and not quality[i]["kept"]
        assert copies[i]["fingerprint"] == "0" * 16 and copies[i]["component_id"] == 0
        assert notices[i]["n_words"] == notices[i]["n_base"] == 0 and notices[i]["first_word"] is None
        assert languages[i]["lang_pred"] == "und"
        assert 0 <= scores[i]["score"] <= 1
    assert copies[4]["component_id"] == copies[5]["component_id"] == 4
    assert quality[6]["n_words"] == len(LONG.split())


def test_vectors_and_addresses_without_content_have_defined_results(spark, folders):
    vectors = _by_id(queries.near_duplicate_vectors(spark, f"{folders}/odd"))
    assert [vectors[i]["n_links"] for i in (1, 2, 3, 4, 5, 6, 7)] == [2, 2, 0, 0, 0, 0, 0]
    assert vectors[2]["component_id"] == 1 and vectors[7]["kept"]
    pages = _by_id(queries.page_verdicts(spark, f"{folders}/odd"))
    assert all((pages[i]["host"], pages[i]["path"], pages[i]["rule"]) == ("", "", None) for i in (1, 2, 3))
    assert (pages[4]["host"], pages[4]["rule"], pages[4]["verdict"]) == ("a.example.org", "example.org/es/", "block")
