"""Find licence notices in texts by diagonal voting.

Every run of two words is hashed and joined to the positions where the templates have the
same two words. A match at text position p and template position t votes for the diagonal
p - t: an unchanged notice puts all its votes on one diagonal, and inserted or missing words
shift the rest to a neighbouring one. Neighbouring diagonals are merged into spans, and a
span counts as a notice when it holds enough of the template's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import WordHashes, plain_words, utf8

# Phrases that count wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening words of widely used licence notices, and their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of": "gpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
}

GRAM = 2
SHIFT = 3  # diagonals this near belong to one span
HITS = "n_words bigint, hits array<struct<at:bigint,hash:bigint,words:string>>"


def _gram_hashes(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    h = hashes.of(words)
    return ((h[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ h[1:]).view(np.int64)


def _templates(texts: dict[str, str]) -> list[tuple[int, str, int, int, int, str]]:
    """(template, label, two-word runs, position, hash, words) of every run of the templates."""
    rows = []
    for i, (text, label) in enumerate(texts.items()):
        words = plain_words(text.encode())
        if len(words) < GRAM:
            raise ValueError(f"a template needs at least {GRAM} words: {text!r}")
        for at, h in enumerate(_gram_hashes(words, WordHashes()).tolist()):
            rows.append((i, label, len(words) - 1, at, h, b" ".join(words[at : at + GRAM]).decode()))
    return rows


def scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
         notices: dict[str, str] = NOTICES, least_share: float = 0.75) -> DataFrame:
    """One row per document with the places of phrases and notices.

    Returns (id, n_words, n_places, first_word, last_word, phrase_labels, notice_labels,
    share, spans): the number of phrase places with their smallest and largest start; sorted
    distinct labels as arrays; the largest share of a template found, 0 to 1; and a (label,
    first_word, share) per notice. A NULL text has no words. Repeated rows and rows with a
    NULL id are scanned each for itself. ``phrases`` and ``notices`` are given by the caller
    and travel to every task, so they should stay small.
    """
    spark = documents.sparkSession
    rows = [(*r, True) for r in _templates(phrases)] + [(r[0] + len(phrases), *r[1:], False) for r in _templates(notices)]
    schema = "template int, label string, size int, t_at bigint, hash bigint, t_words string, phrase boolean"
    templates = spark.createDataFrame(rows, schema)
    known = np.unique(np.array([r[4] for r in rows], np.int64))
    id_type = documents.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs that no template has could join to nothing, so they are left out here.
        hashes, maybe = WordHashes(), np.zeros(1 << 16, bool)
        maybe[known & 0xFFFF] = True
        for batch in batches:
            counts, hits = [], []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                counts.append(len(words))
                grams = _gram_hashes(words, hashes) if len(words) >= GRAM else known[:0]
                at = np.flatnonzero(maybe[grams & 0xFFFF])
                at = at[np.isin(grams[at], known)]
                hits.append([
                    {"at": i, "hash": h, "words": b" ".join(words[i : i + GRAM]).decode("utf-8", "replace")}
                    for i, h in zip(at.tolist(), grams[at].tolist(), strict=True)
                ])
            kind = pa.list_(pa.struct([("at", pa.int64()), ("hash", pa.int64()), ("words", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(counts, pa.int64()), pa.array(hits, kind)],
                ["id", "row", "n_words", "hits"],
            )

    texts = documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), utf8(text_col).alias("text"))
    found = texts.mapInArrow(find, f"id {id_type}, row bigint, {HITS}").checkpoint()

    votes = (
        found.select("row", F.explode("hits").alias("hit"))
        .select("row", "hit.*")
        .join(F.broadcast(templates), "hash")
        .filter("words = t_words")
        .groupBy("row", "template", "label", "size", "phrase", (F.col("at") - F.col("t_at")).alias("diagonal"))
        .agg(F.collect_set("t_at").alias("met"))
    )
    exact = votes.filter(F.col("phrase") & (F.size("met") == F.col("size")))
    places = exact.groupBy("row").agg(
        F.count("*").alias("n_places"),
        F.min("diagonal").alias("first_word"),
        F.max("diagonal").alias("last_word"),
        F.array_sort(F.collect_set("label")).alias("phrase_labels"),
    )

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True))
    spans = (
        votes.filter("NOT phrase")
        .withColumn("opens", opens.cast("int"))
        .withColumn("span", F.sum("opens").over(along))
        .groupBy("row", "template", "label", "size", "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("met")))).alias("n"), F.min("diagonal").alias("start"))
        .withColumn("share", F.col("n") / F.col("size"))
        .filter(F.col("share") >= least_share)
    )
    notices_found = spans.groupBy("row").agg(
        F.array_sort(F.collect_set("label")).alias("notice_labels"),
        F.max("share").alias("share"),
        F.array_sort(F.collect_list(F.struct("label", F.greatest("start", F.lit(0)).alias("first_word"), "share"))).alias("spans"),
    )
    none = F.array().cast("array<string>")
    return (
        found.select("id", "row", "n_words")
        .join(places, "row", "left")
        .join(notices_found, "row", "left")
        .select(
            "id",
            "n_words",
            F.coalesce("n_places", F.lit(0)).alias("n_places"),
            "first_word",
            "last_word",
            F.coalesce("phrase_labels", none).alias("phrase_labels"),
            F.coalesce("notice_labels", none).alias("notice_labels"),
            F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("share"),
            "spans",
        )
    )
