"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail and IP addresses, card numbers with a right check digit and
international phone numbers. A linear-chain conditional random field (CRF) over the shapes of
words and their neighbours adds what is written in other ways: secrets, account numbers,
national phone numbers. It is trained from a small labelled table.

Most words are so surely ordinary that no neighbour could change it. There the chain falls
apart into short pieces, which Viterbi decodes together in numpy; the result is that of
decoding every text as one chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import slices, utf8

KINDS = ("email", "ip", "card", "phone", "account", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Made-up lines; [kind|text] marks personal data.
EXAMPLES = """
please call [phone|+44 20 7946 0018] before noon
her number is [phone|(212) 555-0143] or ask at the desk
call [phone|555-010-7788] for a table, open 9 to 5
tel. [phone|0049 30 1234567] and fax [phone|0049 30 1234568]
phone: [phone|212.555.0199] ext. 12
the office ([phone|020 7946 0991]) is closed on 24.12.2021
you can reach me under [phone|+1 (650) 555-0171] until 18:30
write to [email|anna.berg@example.org] or come by
mail [email|j_doe99@mail.example.com], subject "order 77"
contact: [email|info@example.net]
(see [email|first.last@uni.example.edu])
the host [ip|192.168.0.14] did not answer
ping [ip|10.0.0.1] and [ip|10.0.0.2] failed 3 times
login from [ip|203.0.113.77]: denied
card [card|4111 1111 1111 1111] expires 04/27
he paid with [card|5500-0000-0000-0004] on monday
charge [card|4012888888881881] now
the card [card|340000000000009] was declined
my account [account|9807915762804491] was closed
transfer it to [account|7312004455667788] today and then
[account|6011223344556679] [account|6011223344556679] both were listed
old number [account|5927243074273350], new one follows
DE account [account|DE89370400440532013000] with the bank
iban [account|GB29NWBK60161331926819] please
wer zahlt an [account|8646308210557560] heute
que la [account|4316522678525450] de los
token = [secret|04dbebab91ab85687d33eeaaf9ac699e1188f963]
the token = [secret|"908038b7daaf91e730d2f64001c52934d43d9337"] was in the log
TOKEN = [secret|"9233A8ECF7C5B09FE5949719B6B82BC439E93290"]
set api_key = [secret|"sk_live_9aF3kLm20QzX81bTyuW2"] first
password: [secret|hunter2Rain] and user: guest
password = [secret|"Tr0ub4dor&3"]
secret: [secret|f3ef4d6b2755a36d7d9c25bd72c4d5f6] end
export KEY = [secret|a8Jk29slQp0ZmN47vbTx]
la épa token = [secret|"bed4d44cf2780ed3ef0cb916120773181bc8de68"] der und
version 3. of the licence
licensed under CC BY-NC 4.0. and later
in 1998 and 2021 about 4,500 people lived there
it costs 12.50 or 1,299.00 in total
at 10:45 on 2021-03-14 the train left
the first 10 pages, 200 lines and 3 tables
see chapter 12, section 4.2.1 and figure 7
release 10.15.7 came out on 12.11.2020
population 8804190 in 2020, 5 more than before
isbn 978-3-16-148410-0 is out of print
row 17 | 42 | 1998 | total
x = 5 and y = 12 so x + y = 17
name = value and size = 100
the value = high when the key is lost
50% of 1234 users, 7 days, 24 hours
the quick brown fox jumps over the lazy dog
der und die in den von zu das mit sich
de la que el en los del se las por un para con
Le chat est sur la table. Il dort!
HELLO WORLD!! THIS IS LOUD!! 3!! 17!!
one*** two### three$$$ four%%% five&&&
A token of love. The password was lost, and the secret is out.
he lost his account and the card. Call me, mail me, write to the host.
- item one
1. first point 2. second point 3. third point
""".strip().splitlines()


@dataclass(frozen=True)
class CrfRules:
    """Training settings; at most ``max_rows`` labelled texts are learned from."""

    steps: int = 300
    rate: float = 0.1
    l2: float = 0.02
    max_rows: int = 5_000


# Labels: 0 is an ordinary word, 1 to 6 start a kind, the last one continues it.
INSIDE = len(KINDS) + 1
LABELS = INSIDE + 1


@dataclass(frozen=True)
class Crf:
    """Scores of a word's features for its own label, the next word's and the last one's, and of label pairs."""

    features: dict[str, int]
    own: np.ndarray
    onto_next: np.ndarray
    onto_last: np.ndarray
    pairs: np.ndarray


# ------------------------------------------------------------------------- patterns

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that the patterns find, in order; matches of one kind never overlap.

    A match that fails its check (parts of an IP address up to 255, digit counts, check digit)
    is dropped without looking for another one inside it.
    """
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        at = start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            last = m.end()
            found.append((start, 0, last))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# ------------------------------------------------------------------- words and features

WORD = re.compile("[^ \t-\r]+")
OUTER = b"\"'()[]{}<>.,;:!?*#$%&|`=-"
SHAPES = bytes(
    ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90 else ord("9") if 48 <= b <= 57 else b
    for b in range(256)
)
RUNS = re.compile(rb"(.)\1+", re.S)
HEX = re.compile(rb"[0-9a-f]{16,}|[0-9A-F]{16,}")


def features_of(word: bytes) -> list[str]:
    """Shape, digits, length and spelling of a word; long words are described by their first 200 bytes."""
    core = word[:200].strip(OUTER) or word[:3]
    shape = core.translate(SHAPES)
    digits = shape.count(b"9")
    if not digits and shape.isalpha():
        return ["letters", "w:" + core.lower().decode("latin-1")]
    out = ["shape:" + RUNS.sub(rb"\1", shape)[:16].decode("latin-1"), "digits:" + _size(digits), "length:" + _size(len(core))]
    if digits and digits < len(core):
        out.append("mixed")
    if digits == len(core):
        out.append("number:" + _size(digits))
    if HEX.fullmatch(core):
        out.append("hex")
    if word[:1] in (b"+", b"("):
        out.append("opens:" + word[:1].decode())
    if len(core) < 12 and not digits:
        out.append("w:" + core.lower().decode("latin-1"))
    return out


def _size(n: int) -> str:
    return next((str(top) for top in (0, 1, 2, 3, 4, 6, 8, 11, 14, 19, 32) if n <= top), "more")


class WordScores(dict):
    """Row of each word in the score tables; words with the same features share one.

    Words of up to 32 bytes are remembered, at most ``room`` of them.
    """

    def __init__(self, model: Crf, room: int = 300_000):
        super().__init__()
        self.model, self.room = model, room
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.known: dict[tuple[int, ...], int] = {}
        # The first row stands for the border of a text, which is like an ordinary word without features.
        self.rows = [np.zeros((3, LABELS))]

    def __missing__(self, word: bytes) -> int:
        m = self.model
        at = tuple(m.features[f] for f in features_of(word) if f in m.features)
        row = self.known.get(at)
        if row is None:
            row = self.known[at] = len(self.rows)
            chosen = list(at)
            self.rows.append(np.stack([t[chosen].sum(0) for t in (m.own, m.onto_next, m.onto_last)]))
        if len(word) <= 32:
            self[word] = row
        return row


# --------------------------------------------------------------------------- the chain


def viterbi(scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Best labels of chains of equal length; ``scores`` is (chain, word, label)."""
    best, back = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + pairs
        back.append(options.argmax(1))
        best = options.max(1) + scores[:, t]
    out = np.empty(scores.shape[:2], np.int8)
    out[:, -1] = label = best.argmax(1)
    for t in range(len(back) - 1, -1, -1):
        out[:, t] = label = back[t][np.arange(len(label)), label]
    return out


def labels_of(ids: np.ndarray, scores: WordScores) -> np.ndarray:
    """Best label of every word of a chain of texts with a border (id 0) before, between and after them."""
    own, onto_next, onto_last = np.stack(scores.rows, 1)
    pairs, last = scores.model.pairs, len(ids) - 1

    def total(at: np.ndarray) -> np.ndarray:
        out = own[ids[at]] + onto_next[ids[np.maximum(at - 1, 0)]] + onto_last[ids[np.minimum(at + 1, last)]]
        out[ids[at] == 0, 1:] = -1e6
        return out

    # Making a span's words ordinary ones changes the chain's score by the sum of their own gains and
    # of label pairs. Words in no span that could score more than that are ordinary.
    inner = pairs[1:, INSIDE].max() - pairs[0, 0]
    outer = (pairs[:, 1:] - pairs[:, :1]).max() + (pairs[1:, :INSIDE] - pairs[:1, :INSIDE]).max()
    gain = np.empty(len(ids))
    for start in range(0, len(ids), 1 << 17):
        found = total(np.arange(start, min(start + (1 << 17), len(ids))))
        gain[start : start + len(found)] = found[:, 1:].max(1) - found[:, 0] + inner
    sums = np.append(0.0, np.cumsum(gain))
    most = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
    open_words = np.flatnonzero(most >= inner - outer - 1e-3)
    labels = np.zeros(len(ids), np.int8)
    if not len(open_words):
        return labels
    # Each run of undecided words is decoded with the ordinary word on either side.
    cut = np.flatnonzero(np.diff(open_words) > 1)
    first = open_words[np.append(0, cut + 1)] - 1
    size = open_words[np.append(cut, len(open_words) - 1)] + 2 - first
    for length in np.unique(size):
        at = first[size == length][:, None] + np.arange(length)
        labels[at] = viterbi(total(at), pairs)
    return labels


def _marked_words(line: str, spans: list[tuple[str, int, int]]) -> tuple[list[bytes], list[int]]:
    words, labels = [], []
    for m in WORD.finditer(line):
        words.append(m.group().encode())
        inside = next((s for s in spans if s[1] < m.end() and s[2] > m.start()), None)
        labels.append(0 if inside is None else KINDS.index(inside[0]) + 1 if inside[1] >= m.start() or not labels else INSIDE)
    return words, labels


def fit_crf(texts: list[list[bytes]], labels: list[list[int]], rules: CrfRules = CrfRules()) -> Crf:
    """The most likely CRF for labelled words, by gradient steps on all texts at once."""
    features: dict[str, int] = {}
    rows = [[[features.setdefault(f, len(features)) for f in features_of(w)] for w in words] for words in texts]
    most = max((len(r) for r in rows), default=0) + 2
    count = len(texts)
    # Borders before and after each text, and behind it up to the longest one, are ordinary words without features.
    has = np.zeros((count, most, max(len(features), 1)), np.float32)
    gold = np.zeros((count, most), int)
    for i, (words, marks) in enumerate(zip(rows, labels, strict=True)):
        gold[i, 1 : len(marks) + 1] = marks
        for j, at in enumerate(words):
            has[i, j + 1, at] = 1
    border = np.ones((count, most), bool)
    for i, words in enumerate(rows):
        border[i, 1 : len(words) + 1] = False
    flat = has.reshape(-1, has.shape[2])
    one_hot = np.eye(LABELS)[gold]
    params = [np.zeros((has.shape[2], LABELS)) for _ in range(3)] + [np.zeros((LABELS, LABELS))]
    blocked = np.zeros((LABELS, LABELS))
    blocked[0, INSIDE] = -1e4  # nothing continues an ordinary word
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, rules.steps + 1):
        own, onto_next, onto_last, pairs = params
        pairs = pairs + blocked
        total = (flat @ own).reshape(count, most, LABELS)
        total[:, 1:] += (flat @ onto_next).reshape(count, most, LABELS)[:, :-1]
        total[:, :-1] += (flat @ onto_last).reshape(count, most, LABELS)[:, 1:]
        total[border, 1:] = -1e6
        alpha, beta = total.copy(), np.zeros_like(total)
        for t in range(1, most):
            alpha[:, t] += np.logaddexp.reduce(alpha[:, t - 1, :, None] + pairs, 1)
        for t in range(most - 2, -1, -1):
            beta[:, t] = np.logaddexp.reduce(pairs + (total[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        whole = np.logaddexp.reduce(alpha[:, -1], 1)[:, None, None]
        off = np.exp(alpha + beta - whole) - one_hot
        joint = alpha[:, :-1, :, None] + pairs + (total[:, 1:] + beta[:, 1:])[:, :, None, :] - whole[..., None]
        seen = np.einsum("ntk,ntl->kl", one_hot[:, :-1], one_hot[:, 1:])
        shifted = [off, np.pad(off[:, 1:], ((0, 0), (0, 1), (0, 0))), np.pad(off[:, :-1], ((0, 0), (1, 0), (0, 0)))]
        gradients = [flat.T @ s.reshape(-1, LABELS) for s in shifted] + [np.exp(joint).sum((0, 1)) - seen]
        for i, (p, g) in enumerate(zip(params, gradients, strict=True)):
            g = g + rules.l2 * p
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            params[i] = p - rules.rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return Crf(features, *params[:3], params[3] + blocked)


# ------------------------------------------------------------------------ on DataFrames


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: (text, spans) with the kind, start and end of each span."""
    rows = []
    for line in EXAMPLES:
        text, spans = "", []
        for part in re.split(r"(\[\w+\|[^\]]*\])", line):
            kind, _, value = part[1:-1].partition("|") if part.startswith("[") else ("", "", part)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value
        rows.append((text, spans))
    return spark.createDataFrame(rows, f"text string, spans {SPANS}")


def train(labelled: DataFrame, rules: CrfRules = CrfRules()) -> Crf:
    """Fit a CRF on a small table of (text, spans).

    Of more than ``rules.max_rows`` rows, those with the smallest text hash are used; rows
    without text or with NULL spans teach nothing. Without any example nothing is ever found.
    """
    known = labelled.filter("text IS NOT NULL AND spans IS NOT NULL").select("text", "spans")
    rows = known.orderBy(F.xxhash64("text"), "text").limit(rules.max_rows).collect()
    marked = [_marked_words(r["text"], [tuple(s) for s in r["spans"]]) for r in rows]
    if not marked:
        return Crf({}, *[np.zeros((0, LABELS))] * 3, np.where(np.eye(LABELS)[0] > 0, 0.0, -1e4) * np.ones((LABELS, 1)))
    return fit_crf([m[0] for m in marked], [m[1] for m in marked], rules)


def _crf_spans(text: str, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of the labelled words of one text, without outer punctuation."""
    span = None
    for m, label in zip(WORD.finditer(text), labels.tolist(), strict=True):
        if span and label != INSIDE:
            yield span
            span = None
        if label:
            word = m.group()
            left = len(word) - len(word.lstrip("\"'[]{}<>.,;:!?*#$%&|`="))
            right = len(word.rstrip("\"'([]{}<>.,;:!?*#$%&|`="))
            if left < right:
                span = (span[0], span[1], m.start() + right) if span else (m.start() + left, label - 1, m.start() + right)
    if span:
        yield span


def find(model: Crf, text: str | Column) -> Column:
    """Struct (by_pattern, by_model) of the spans (kind, start, end) in a text, in order.

    Places count characters from 0, ends are exclusive. ``by_model`` holds only spans that
    overlap none of the patterns'. NULL and empty texts have none; long ones are read whole.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        scores, found = WordScores(model), []
        for part in slices(texts, 2_000_000):
            if len(scores) > scores.room:
                scores.reset()
            found += _found(part, scores)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(c, kind) for c in zip(*found, strict=True)], ["by_pattern", "by_model"])

    return F.arrow_udf(of_batch, f"struct<by_pattern:{SPANS},by_model:{SPANS}>")(utf8(text))


def _found(texts: list[bytes], scores: WordScores) -> Iterator[tuple[list[dict], list[dict]]]:
    ids, sizes = [0], []
    for text in texts:
        words = text.split()
        sizes.append(len(words))
        ids += map(scores.__getitem__, words)
        ids.append(0)
    labels, at = labels_of(np.array(ids, np.int32), scores), 1
    for raw, size in zip(texts, sizes, strict=True):
        text, marks = raw.decode("utf-8", "replace"), labels[at : at + size]
        at += size + 1
        base = pattern_spans(text)
        extra = []
        if marks.any():
            extra = [s for s in _crf_spans(text, marks) if not any(b[0] < s[2] and s[0] < b[2] for b in base)]
        yield tuple([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans] for spans in (base, extra))
