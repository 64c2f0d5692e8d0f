"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams (one to three bytes of lower-case UTF-8
text, white space and digits as one blank) in order. A text gets the language whose profile
is nearest in out-of-place distance: the sum, over the text's own most frequent n-grams, of
how far each is from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import slices, utf8

LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
UNKNOWN = "und"


@dataclass(frozen=True)
class ProfileRules:
    """N-grams per profile, and the largest number of texts learned from for one language."""

    places: int = 400
    texts_per_language: int = 1500


@dataclass(frozen=True)
class Profiles:
    """Languages and, for each n-gram in any profile, its place in every language's profile."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray  # one row per n-gram and one for all others; a missing n-gram is in the last place
    depth: int


def gram_counts(texts: list[bytes], block: int = 1_000_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, n-gram, count) of every distinct n-gram of each lower-case text, sorted by the first two."""
    joined = b"".join(b" " + b" ".join(t.translate(LETTERS).split()) + b" " for t in texts)
    sizes = [len(b" ".join(t.translate(LETTERS).split())) + 2 for t in texts]
    codes = np.frombuffer(joined, np.uint8)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    found, counts = [], []
    for start in range(0, len(codes), block):
        c = codes[start : start + block + 2].astype(np.int64)
        o = owner[start : start + block + 2] << 24
        here = min(block, len(c))
        keys = [(o | c)[:here][c[:here] != 32]]
        for n in (2, 3):
            gram = sum(c[k : len(c) - n + 1 + k] << (8 * (n - 1 - k)) for k in range(n))
            inside = o[: len(gram)] == o[n - 1 :]
            keys.append((o[: len(gram)] | gram)[:here][inside[:here]])
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        found.append(key)
        counts.append(count)
    if len(found) == 1:
        key, count = found[0], counts[0]
    else:
        key, at = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_inverse=True)
        count = np.bincount(at, np.concatenate(counts or [np.empty(0)]), len(key)).astype(np.int64)
    return key >> 24, key & 0xFFFFFF, count


def learn_profiles(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   rules: ProfileRules = ProfileRules()) -> Profiles:
    """Profiles of the languages named in ``lang_col``.

    Of a language with more than ``rules.texts_per_language`` texts, those with the smallest
    id hash are used. Rows with a NULL id or language teach nothing.
    """
    order = F.xxhash64(F.lit(1), F.col("id"))
    first = Window.partitionBy("lang").orderBy(order)
    known = documents.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"))
    known = known.filter("id IS NOT NULL AND lang IS NOT NULL")
    # A share of each language, by hash, that holds its chosen texts with room to spare: few rows are ranked.
    share = (1.2 * rules.texts_per_language + 300) / F.count("*")
    chosen = (
        known.join(F.broadcast(known.groupBy("lang").agg(share.alias("share"))), "lang")  # a row per profile
        .filter(order / F.lit(2.0**64) + 0.5 <= F.col("share"))
        .withColumn("n", F.row_number().over(first))
        .filter(F.col("n") <= rules.texts_per_language)
        .select("id", "lang")
    )
    texts = documents.select(F.col(id_col).alias("id"), utf8(F.lower(text_col)).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, at = batch.column("lang").to_pylist(), 0
            for part in slices(batch.column("text")):
                names = sorted(set(langs[at : at + len(part)]))
                owner = np.array([names.index(x) for x in langs[at : at + len(part)]])
                text, gram, n = gram_counts(part)
                key, where = np.unique(owner[text] << 24 | gram, return_inverse=True)
                total = np.bincount(where, n, len(key)).astype(np.int64)
                lang = pa.array(names, pa.string()).take(pa.array(key >> 24))
                yield pa.RecordBatch.from_arrays([lang, pa.array(key & 0xFFFFFF), pa.array(total)], ["lang", "gram", "n"])
                at += len(part)

    counted = texts.join(F.broadcast(chosen), "id").select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    ranked = (
        counted.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1)
        .filter(F.col("place") < rules.places)
        .toPandas()
    )
    languages = sorted(ranked["lang"].unique())
    grams = np.unique(ranked["gram"].to_numpy(np.int64))
    places = np.full((len(grams) + 1, len(languages)), rules.places, np.int64)
    places[np.searchsorted(grams, ranked["gram"]), [languages.index(x) for x in ranked["lang"]]] = ranked["place"]
    return Profiles(languages, grams, places, rules.places)


def nearest_languages(texts: list[bytes], profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Number of each text's nearest language (-1 without n-grams) and the closeness, 0 to 1."""
    best, closeness = np.full(len(texts), -1), np.zeros(len(texts))
    text, gram, count = gram_counts(texts)
    if not len(text) or not profiles.languages:
        return best, closeness
    order = np.lexsort((gram, -count, text))
    text, gram = text[order], gram[order]
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    place = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    top = place < profiles.depth
    text, gram, place = text[top], gram[top], place[top]
    at = np.searchsorted(profiles.grams, gram)
    at[profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != gram] = len(profiles.grams)
    away = np.where(at[:, None] == len(profiles.grams), profiles.depth, np.abs(profiles.places[at] - place[:, None]))
    away[profiles.places[at] == profiles.depth] = profiles.depth
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    distance = np.add.reduceat(away, starts)
    size = np.diff(np.append(starts, len(text)))
    best[text[starts]] = distance.argmin(1)
    closeness[text[starts]] = 1 - distance.min(1) / (size * profiles.depth)
    return best, closeness


def identify(profiles: Profiles, text: str | Column) -> Column:
    """Struct column (lang, score). Texts that are NULL or have no letter get ``und`` and 0.

    Equal distances go to the language first in the alphabet.
    """
    text = F.col(text) if isinstance(text, str) else text

    def of_batch(batch: pa.Array) -> pa.Array:
        parts = [nearest_languages(part, profiles) for part in slices(batch, 2_000_000)]
        best = np.concatenate([np.empty(0, np.int64), *(b for b, _ in parts)])
        names = pa.array([*profiles.languages, UNKNOWN], pa.string())
        score = np.concatenate([np.empty(0), *(s for _, s in parts)])
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], ["lang", "score"])

    found = F.arrow_udf(of_batch, "struct<lang:string,score:double>")(utf8(F.lower(text)))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)
