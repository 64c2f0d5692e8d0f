"""Personal data: patterns and the CRF against plain versions (all names, numbers and secrets are made up)."""

import itertools
import random
import re

import numpy as np
import pytest

from fareweather.llm import personal_data as pii

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _holds(kind: int, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        doubled = [int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_patterns_equal_plain_ones():
    rng = random.Random(11)
    pieces = ["@", ".", "a", "b-c", "%", "7", "255", "256", "0", " ", "-", "+", "(", ")", "é", "\n", "4111111111111111", "x@y.z", "1.2.3"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        plain = [(m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if _holds(k, m.group())]
        assert pii.pattern_spans(text) == sorted(plain), text


def test_very_long_runs_take_linear_time():
    for text in ("7" * 300_000, "a." * 150_000, "1.2." * 80_000, "+1 " * 100_000, "@" * 300_000, "a-" * 100_000 + "@"):
        pii.pattern_spans(text)


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    scores, pairs = rng.normal(size=(6, 4, 3)), rng.normal(size=(3, 3))
    for chain, labels in zip(scores, pii.viterbi(scores, pairs), strict=True):
        def value(path):
            return sum(chain[t, k] for t, k in enumerate(path)) + sum(pairs[a, b] for a, b in itertools.pairwise(path))
        assert value(labels) == pytest.approx(max(map(value, itertools.product(range(3), repeat=4))))


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(pii.labelled_examples(spark))


def test_decoding_in_pieces_equals_decoding_whole_texts(model):
    scores, rng = pii.WordScores(model), random.Random(4)
    words = [w.encode() for line in pii.EXAMPLES for w in re.sub(r"\[\w+\||\]", "", line).split()]
    for _ in range(60):
        ids = np.array([0, *[scores[rng.choice(words)] for _ in range(rng.randint(1, 60))], 0])
        own, onto_next, onto_last = np.stack(scores.rows, 1)
        total = own[ids]
        total[1:] += onto_next[ids[:-1]]
        total[:-1] += onto_last[ids[1:]]
        total[ids == 0, 1:] = -1e6
        assert (pii.labels_of(ids, scores) == pii.viterbi(total[None], model.pairs)[0]).all()


UNSEEN = [
    ("ring her on (646) 555-0188 tomorrow", ["(646) 555-0188"]),
    ("the build token = '5d1b8c0f9e7a46b2a1c3d4e5f60718293a4b5c6d' leaked", ["5d1b8c0f9e7a46b2a1c3d4e5f60718293a4b5c6d"]),
    ("bitte auf 7201994455667123 zahlen", ["7201994455667123"]),
    ("in 2019 the 12 teams played 48 games over 3.5 weeks", []),
    ("version 10.4 is 20% faster than 9.8", []),
    ("eine ganz normale Zeile ohne alles", []),
]


def test_unseen_lines(spark, model):
    rows = spark.createDataFrame([(t,) for t, _ in UNSEEN], "text string")
    found = rows.select("text", pii.find(model, "text").alias("f")).collect()
    assert [[r["text"][s["start"] : s["end"]] for s in r["f"]["by_model"]] for r in found] == [e for _, e in UNSEEN]


def test_patterns_stay_and_places_count_characters(spark, model):
    text = "éé 😀 mail ann@example.org, ip 10.0.0.1, call +1 (212) 555-0143 or 4111 1111 1111 1111"
    (row,) = spark.createDataFrame([(text,)], "text string").select(pii.find(model, "text").alias("f")).collect()
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in row["f"]["by_pattern"]]
    assert spans == [("email", "ann@example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (212) 555-0143"), ("card", "4111 1111 1111 1111")]
    assert not row["f"]["by_model"]


def test_odd_texts(spark, model):
    rows = [None, "", "  \n ", "call 555-010-7788 " * 20_000]
    frame = spark.createDataFrame([(t, "x") for t in rows], "text string, spans string")
    sizes = [len(r["f"]["by_model"]) for r in frame.select(pii.find(model, "text").alias("f")).collect()]
    assert sizes == [0, 0, 0, 20_000]
    assert frame.limit(0).select(pii.find(model, "text")).count() == 0


def test_without_examples_only_patterns_find(spark):
    model = pii.train(pii.labelled_examples(spark).limit(0))
    row = spark.createDataFrame([("a@b.cd token = 1a2b3c4d5e6f7a8b9c",)], "text string").select(pii.find(model, "text").alias("f")).first()
    assert len(row["f"]["by_pattern"]) == 1 and not row["f"]["by_model"]
