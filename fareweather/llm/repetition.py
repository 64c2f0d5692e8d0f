"""Quality rules on repetition inside a text, found with a suffix array over its words.

The words of many texts are sorted as suffixes at once, by prefix doubling, and longest
common prefixes (LCP) of neighbours in that order are read off the doubling ranks. The
deepest LCP interval that holds a suffix tells how long the longest repeated substring
starting there is. The spans of all maximal repeated substrings are united; a text is
rejected when they cover too much of it, or when a single repeat is too long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import slices, utf8

NOT_A_CHARACTER = bytes([*range(9, 14), 32, *range(128, 192)])  # white space, later bytes of a character
SYMBOLS = b"#*$%&|<>"
SUFFIX = "struct<words:bigint,chars:bigint,symbols:bigint,dup_lines:bigint,window_words:bigint,repeat_words:bigint,longest:bigint>"


@dataclass(frozen=True)
class RepetitionRules:
    """Bounds of a text worth keeping."""

    min_words: int = 20
    window: int = 8  # words of the windows whose repeats are counted
    max_window_percent: int = 30
    min_repeat: int = 5  # shorter repeated substrings are ordinary phrases
    max_covered: float = 0.35
    max_longest: float = 0.25  # longest repeat, as a share of the text


class Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def longest_repeats(words: np.ndarray, at_least: int = 4) -> np.ndarray:
    """For each position, the length of the longest substring that starts there and occurs again.

    ``words`` are numbers; a number that occurs once (such as an end mark) ends all repeats.
    Lengths under ``at_least``, a power of two, are given as 0.
    """
    n = len(words)
    order = np.argsort(words)
    ordered = words[order]
    first = np.empty(n, bool)
    first[:1] = True
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    place = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, place, 0))
    tied = order[~(first & np.append(first[1:], True))]
    ranks, step = {1: rank}, 1
    while len(tied):
        key = rank[tied] * n + rank[np.minimum(tied + step, n - 1)]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        first = np.append(True, key[1:] != key[:-1])
        group = key // n
        opens = np.append(True, group[1:] != group[:-1])
        place = np.arange(len(tied))
        opened = np.maximum.accumulate(np.where(opens, place, 0))
        rank = rank.copy()
        rank[tied] = group + np.maximum.accumulate(np.where(first, place, 0)) - opened
        tied = tied[~(first & np.append(first[1:], True))]
        step *= 2
        if step >= at_least:
            ranks[step] = rank
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    coarse = ranks.get(at_least, rank)
    out = np.zeros(n, np.int64)
    left, right = suffixes[:-1], suffixes[1:]
    alike = coarse[left] == coarse[right]
    left, right = left[alike], right[alike]
    common = np.zeros(len(left), np.int64)
    steps = sorted((s for s in ranks if s >= at_least), reverse=True)
    for s in [*steps, *(at_least >> k for k in range(1, at_least.bit_length()))]:
        if s not in ranks:
            ranks[s] = _ranks_of(words, s)
        r = ranks[s]
        common += s * (r[np.minimum(left + common, n - 1)] == r[np.minimum(right + common, n - 1)])
    np.maximum.at(out, left, common)
    np.maximum.at(out, right, common)
    return out


def _ranks_of(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes that are equal where ``length`` words are (used for the last steps below ``at_least``)."""
    out = words.astype(np.uint64)
    for k in range(1, length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.append(words[k:], np.full(k, -1)).astype(np.uint64)
    return out


def _covered(starts: np.ndarray, length: int) -> np.ndarray:
    """1 where a position lies in [s, s + length) of a marked start s."""
    total = np.cumsum(np.concatenate([np.zeros(length, np.int64), starts]))
    return (total[length:] > total[:-length]).astype(np.int64)


def measure(texts: list[bytes], rules: RepetitionRules) -> np.ndarray:
    """Rows (words, chars, symbols, dup_lines, window_words, repeat_words, longest) for the texts."""
    numbers, words, ends = Numbers(), [], []
    out = np.zeros((len(texts), 7), np.int64)
    for i, text in enumerate(texts):
        found = text.split()
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        out[i, :4] = (
            len(found),
            len(text.translate(None, NOT_A_CHARACTER)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
        )
        words.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        ends.append(len(found) + 1)
    # A word of one text never equals that of another, and each text ends with a mark of its own.
    joined = np.concatenate([np.append(w + i * (len(numbers) + 1), (i + 1) * (len(numbers) + 1) - 1) for i, w in enumerate(words)])
    shortest = max(1, min(rules.window, rules.min_repeat))
    repeats = longest_repeats(joined, 1 << (shortest.bit_length() - 1))
    starts = np.cumsum([0, *ends[:-1]])
    out[:, 4] = np.add.reduceat(_covered(repeats >= rules.window, rules.window), starts)
    out[:, 5] = np.add.reduceat(_covered(repeats >= rules.min_repeat, rules.min_repeat), starts)
    out[:, 6] = np.maximum.reduceat(repeats, starts)
    return out


def measures(text: str | Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """Struct column of a text's word, line and repetition counts. NULL counts as the empty text.

    ``window_words`` are the words in windows of ``rules.window`` words that occur again in
    the text; ``repeat_words`` those in repeated substrings of ``rules.min_repeat`` words or
    more; ``longest`` is the longest repeat in words.
    """

    def of_batch(batch: pa.Array) -> pa.Array:
        rows = np.concatenate([np.empty((0, 7), np.int64), *(measure(part, rules) for part in slices(batch))])
        names = [field.split(":")[0] for field in SUFFIX[7:-1].split(",")]
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(7)], names)

    return F.arrow_udf(of_batch, SUFFIX)(utf8(text))


def too_short_or_repetitive(m: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """True for texts under ``min_words`` or with too many words in repeated windows."""
    return (m.words < rules.min_words) | (100 * m.window_words > rules.max_window_percent * m.words)


def well_formed(m: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """True for texts that pass every rule: basic counts, covered share and longest repeat."""
    covered = m.repeat_words <= rules.max_covered * m.words
    return ~too_short_or_repetitive(m, rules) & covered & (m.longest <= rules.max_longest * m.words)


def keep_well_formed(documents: DataFrame, text_col: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """``documents`` whose text passes every rule, all columns unchanged."""
    return documents.filter(well_formed(measures(text_col, rules), rules))
