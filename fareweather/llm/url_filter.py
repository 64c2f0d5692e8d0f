"""Judge web addresses by rules, and where no rule fits by the words in host and path.

Host names often run words together. A unigram Viterbi search splits them into the most
likely words, and multinomial naive Bayes scores these together with the words of the path.
It learns from the addresses that a rule decides, so that the rules' verdicts carry over to
addresses alike. Words are counted over whole texts, and every counted word can be part of a
name: the pieces of all distinct names are looked up in the counts by a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A label of a host name has at most 63 characters; a longer run of letters is read in sections of that size.
LABEL = r"\p{L}{1,63}"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for addresses of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlRules:
    """Buckets of the naive Bayes counts, and what is added to each count."""

    buckets: int = 1 << 16
    smoothing: float = 0.5


@dataclass(frozen=True)
class WordOdds:
    """Log odds of ``block`` against ``allow``: of any address beforehand, and of each bucket of words."""

    prior: float
    weights: np.ndarray


def host_of(url: str | Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits, or NULL."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.array_max(F.array(none, *fits))


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """One row (word, n) per distinct word, a run of letters in lower case, of all ``texts``."""
    words = F.explode(F.split(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), r"\P{L}+"))
    return texts.select(words.alias("word")).filter("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def split_name(name: str, words: dict[str, float], unknown: float) -> list[str]:
    """The most likely words whose concatenation is ``name``.

    ``words`` holds log probabilities. Any other piece costs ``unknown`` and 2.5 more for each letter.
    """
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        score, start = max((best[s] + words.get(name[s:end], unknown - 2.5 * (end - s)), s) for s in range(end))
        best.append(score)
        back.append(start)
    out, end = [], len(name)
    while end:
        out.append(name[back[end] : end])
        end = back[end]
    return out[::-1]


def split_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """One row (name, words) per row of ``names``, whose names are distinct and have 1 to 63 letters.

    A name meets each of its pieces once, so even a piece that occurs in every name is a small
    share of the rows to join.
    """
    word_counts = word_counts.checkpoint()
    total = word_counts.agg(F.sum("n")).first()[0] or 1

    def pieces(name: Column) -> Column:
        size = F.length(name)
        return F.flatten(
            F.transform(
                F.sequence(F.lit(1), size),
                lambda start: F.transform(F.sequence(F.lit(1), size - start + 1), lambda n: F.substring(name, start, n)),
            )
        )

    found = (
        names.select("name", F.explode(F.array_distinct(pieces(F.col("name")))).alias("word"))
        .join(word_counts, "word")
        .groupBy("name")
        .agg(F.collect_list(F.struct("word", "n")).alias("known"))
    )

    def split(names: pa.Array, known: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), known.to_pylist(), strict=True)
        return pa.array(
            [split_name(n, {w["word"]: math.log(w["n"] / total) for w in k or ()}, -math.log(total)) for n, k in pairs],
            pa.list_(pa.string()),
        )

    return names.join(found, "name", "left").select("name", F.arrow_udf(split, "array<string>")("name", "known").alias("words"))


def words_of_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """One row (host, host_words) per distinct host with a letter; the words are in no order."""
    names = F.explode(F.regexp_extract_all(F.lower("host"), F.lit(LABEL), F.lit(0))).alias("name")
    named = hosts.select("host").distinct().select("host", names)
    words = split_names(named.select("name").distinct(), word_counts)
    return named.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))


def with_buckets(addresses: DataFrame, host_words: DataFrame, settings: UrlRules = UrlRules()) -> DataFrame:
    """``addresses`` (host, path and more) with the buckets of their words; a word in a host is not the same as in a path."""

    def hashed(words: Column, place: str) -> Column:
        return F.transform(words, lambda w: F.pmod(F.xxhash64(F.lit(place), w), F.lit(settings.buckets)).cast("int"))

    of_host = F.coalesce("host_words", F.array().cast("array<string>"))
    of_path = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), F.lit(0))
    buckets = F.concat(hashed(of_host, "host"), hashed(of_path, "path")).alias("buckets")
    return addresses.join(host_words, "host", "left").select(*addresses.columns, buckets)


def learn(examples: DataFrame, settings: UrlRules = UrlRules()) -> WordOdds:
    """Word odds from examples (buckets, blocked); without any, nothing speaks for or against an address."""
    counted = (  # a row for each bucket at most, and one, with NULL, that counts the addresses
        examples.select("blocked", F.explode(F.concat(F.array(F.lit(None).cast("int")), "buckets")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count_if("blocked").alias("block"), F.count_if(~F.col("blocked")).alias("allow"))
        .toPandas()
    )
    addresses, words = counted[counted["bucket"].isna()], counted[counted["bucket"].notna()]
    weights = np.zeros(settings.buckets)
    if addresses.empty:
        return WordOdds(0.0, weights)
    counts = words[["block", "allow"]].to_numpy(float) + settings.smoothing
    log_share = np.log(counts / counts.sum(0))
    weights[words["bucket"].to_numpy(int)] = log_share[:, 0] - log_share[:, 1]
    blocked, allowed = addresses[["block", "allow"]].to_numpy(float)[0] + settings.smoothing
    return WordOdds(math.log(blocked / allowed), weights)


def block_score(odds: WordOdds, buckets: str | Column) -> Column:
    """Probability, from 0 to 1, that an address with these words is one to block."""

    def score(buckets: pa.Array) -> pa.Array:
        sizes = np.asarray(buckets.value_lengths())
        rows = np.repeat(np.arange(len(sizes)), sizes)
        total = odds.prior + np.bincount(rows, odds.weights[np.asarray(buckets.flatten())], len(sizes))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return F.arrow_udf(score, "double")(buckets)


def judge(pages: DataFrame, rules: list[Rule], word_counts: DataFrame, id_col: str = "page_id", url_col: str = "url",
          settings: UrlRules = UrlRules()) -> DataFrame:
    """One row (id, host, path, rule, verdict, block_score) per page.

    The longest fitting rule decides; without one the verdict is ``block`` if the words make
    that likelier than ``allow``, as learned from the pages that a rule decides. NULL addresses
    and those without ``://`` have an empty host and path and are judged like any other, very
    long ones whole. Repeated rows stay repeated, an empty table gives an empty result, and
    further columns are ignored. ``word_counts`` are those of ``count_words``.
    """
    parsed = pages.select(F.col(id_col).alias("id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    parsed = parsed.withColumn("fits", rule_for(F.col("host"), F.col("path"), rules))
    read = with_buckets(parsed, words_of_hosts(parsed, word_counts).checkpoint(), settings)
    odds = learn(read.filter("fits IS NOT NULL").select("buckets", (F.col("fits.verdict") == "block").alias("blocked")), settings)
    scored = read.withColumn("block_score", block_score(odds, "buckets"))
    guess = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select(
        "id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", guess).alias("verdict"), "block_score"
    )
