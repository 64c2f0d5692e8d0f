"""The operators applied to the tables of a folder; every query reads its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    embeddings,
    language,
    language_model,
    licenses,
    packing,
    personal_data,
    repetition,
    sentencepieces,
    simhash,
    toxicity,
    url_filter,
    whitening,
)
from .text import fold

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is worth keeping."""
    m = F.col("m")
    measured = _table(spark, tables_dir, "documents").select("doc_id", repetition.measures("text").alias("m"))
    return measured.select(
        "doc_id",
        m.words.alias("n_words"),
        m.chars.alias("word_chars"),
        m.symbols.alias("n_symbols"),
        m.dup_lines.alias("n_dup_lines"),
        m.window_words.alias("n_repeat_words"),
        repetition.too_short_or_repetitive(m).alias("base_failed"),
        repetition.well_formed(m).alias("kept"),
        m.repeat_words.alias("n_covered_words"),
        m.longest.alias("longest_repeat"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 words; near copies never share one."""
    documents = _table(spark, tables_dir, "documents")
    # The key carries what packing needs, so that no text has to be joined to its group.
    key = F.struct("doc_id", "source", packing.word_count("text").alias("words")).alias("key")
    found = simhash.near_duplicates(documents.select(key, "text"), "key").select("id.*", "root")
    return packing.pack(found, cluster=F.col("root"), words=F.col("words")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    documents, held_out = _table(spark, tables_dir, "documents"), fold("doc_id", 5) == 0
    model = toxicity.train(documents, _table(spark, tables_dir, "labels").filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan(_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"),
        F.col("share").alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents, held_out = _table(spark, tables_dir, "documents"), fold("doc_id", 4) == 2
    profiles = language.learn_profiles(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(profiles, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding at cosine 0.9 or more, and the smallest vec_id of its group."""
    found = embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by words that go along with the rules' verdicts.

    Words are counted in the pages' own text, tags removed.
    """
    pages = _table(spark, tables_dir, "pages")
    texts = pages.select(F.regexp_replace("html", "<[^>]*>", " ").alias("text"))
    judged = url_filter.judge(pages, URL_RULES, url_filter.count_words(texts, "text"))
    return judged.withColumnRenamed("id", "page_id")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary, and whether decoding gives its text back.

    ``model_file`` is by default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    pieces = sentencepieces.Pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = _table(spark, tables_dir, "documents")
    texts = documents.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    encoded = sentencepieces.encode(texts, pieces, "key")
    restored = F.xxhash64(sentencepieces.decode("ids", pieces)) == F.col("id.hash")
    return encoded.select("id.doc_id", F.size("ids").alias("n_ids"), "ids", restored.alias("restored"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    held_out = fold("doc_id", 10) == 0
    found = language_model.score(_table(spark, tables_dir, "documents"), ~held_out)
    return found.select(
        F.col("id").alias("doc_id"),
        fold("id", 10).eqNullSafe(0).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, learned from all distinct ones."""
    return whitening.whitened_vectors(_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by patterns and by a model learned from the built-in examples."""
    model = personal_data.train(personal_data.labelled_examples(spark))
    found = _table(spark, tables_dir, "documents").select("doc_id", personal_data.find(model, "text").alias("found"))
    base = F.col("found.by_pattern")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def place(span: Column) -> Column:
        return F.struct(span.start, F.array_position(F.lit(list(personal_data.KINDS)), span.kind).alias("rank"), span.alias("span"))

    both = F.array_sort(F.transform(F.concat(base, "found.by_model"), place))
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS[:4]),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.transform(both, lambda x: x.span)).alias("spans"),
    )
