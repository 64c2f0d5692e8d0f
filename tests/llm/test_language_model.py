"""The recurrent language model: gradients, normalisation and scores on made-up texts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareweather.llm import language_model as lm

RULES = lm.ModelRules(hidden=4, classes=2, class_words=3, known_words=8, window=5, learn_every=1, streams=4)


def _network():
    counts = np.array([9, 8, 7, 6, 5, 4])
    vocabulary = lm.Vocabulary(np.arange(6, dtype=np.uint64), counts, np.arange(6), 60, 10, np.full(lm.ENDINGS, 2), np.full(lm.ENDINGS, 1))
    net, rng = lm.Network(RULES, vocabulary), np.random.default_rng(1)
    net.p = {k: rng.normal(0, 0.5, v.shape) for k, v in net.p.items()}
    return net


def test_gradients_equal_differences():
    net, rng = _network(), np.random.default_rng(2)
    x, y = rng.integers(0, 6, (5, 3)), rng.integers(0, 9, (5, 3))
    fresh = rng.random((5, 3)) < 0.3
    y[4, 2] = -1
    start = np.zeros((3, 4))

    def loss(p):
        net.p = p
        states = net.run(x, fresh, start).astype(float)
        return -net.log_shares(states[y >= 0], y[y >= 0]).sum()

    given = {k: v.copy() for k, v in net.p.items()}
    net.squares = {k: np.full_like(v, 1e12) for k, v in net.p.items()}  # so that a step is proportional to the gradient
    net.learn(x, y, fresh, start)
    scale = RULES.rate / 1e6 / (y >= 0).sum() ** 0.5
    step = {k: (given[k] - net.p[k]) / scale for k in given}
    for k, v in given.items():
        at = np.unravel_index(np.abs(step[k]).argmax(), v.shape)
        nudged = [{**given, k: v.copy()} for _ in range(2)]
        nudged[0][k][at] += 1e-2
        nudged[1][k][at] -= 1e-2
        assert step[k][at] == pytest.approx((loss(nudged[0]) - loss(nudged[1])) / 2e-2, rel=0.02)


def test_shares_of_all_outputs_sum_to_one():
    net = _network()
    outputs = 6 + lm.ENDINGS
    state = np.tile(np.array([0.3, -0.2, 0.9, 0.1]), (outputs, 1))
    assert np.exp(net.log_shares(state, np.arange(outputs))).sum() == pytest.approx(1, abs=1e-4)


def test_one_softmax_serves_the_words_of_all_classes(monkeypatch):
    net, calls, exp = _network(), [], np.exp
    monkeypatch.setattr(np, "exp", lambda *args, **kwargs: calls.append(1) or exp(*args, **kwargs))
    net.log_shares(np.zeros((6, 4)), np.arange(6))
    assert len(calls) == 2  # over the classes, and over the words in them


def test_tokens_are_lower_cased_words_and_an_end():
    rng = random.Random(5)
    signs = b" \t\n\x0b\x0c\r\x00\x1c\x1f\x85\xa0ABzZ\xc3\x84."  # made-up bytes, not all of them valid text
    texts = [b"", b" ", b" A b ", *(bytes(rng.choices(signs, k=rng.randrange(12))) for _ in range(500))]
    expected = [[*text.lower().split(), b""] for text in texts]
    lengths, numbers, hashes = lm.tokens(texts)
    assert lengths.tolist() == [len(words) for words in expected]
    words = [word for words in expected for word in words]
    assert len(set(words)) == len(hashes) == len(set(zip(words, hashes[numbers].tolist(), strict=True)))


def test_scores_match_counts_and_beat_them_where_context_helps(spark):
    rng = random.Random(3)
    lexicons = [[f"{c}{i}" for i in range(30)] for c in "ab"]
    texts = [" ".join(rng.choice(lexicons[i % 2]) for _ in range(60)) for i in range(200)] + [None, "", "Never seen WORDS"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rules = lm.ModelRules(classes=4, class_words=8, known_words=40, learn_every=1, streams=8, rounds=3)
    rows = {r["id"]: r for r in lm.score(df, F.col("doc_id") % 10 != 0, rules=rules).collect()}
    words = [(t or "").lower().split() + ["</end>"] for t in texts]
    count = Counter(w for i, t in enumerate(words) if i % 10 for w in t)
    total = sum(count.values())
    for i, t in enumerate(words):
        expected = sum(log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
        assert rows[i]["unigram_score"] == pytest.approx(expected)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(t), sum(w in count for w in t), total)
    held_out = range(0, 200, 10)
    assert sum(rows[i]["score"] for i in held_out) > sum(rows[i]["unigram_score"] for i in held_out)


def test_every_window_of_a_text_is_learned_from(spark):
    rules = lm.ModelRules(hidden=4, classes=2, class_words=3, known_words=8, window=5, streams=4)
    words = list("abcde") * 7

    def weights(text):
        documents = spark.createDataFrame([(" ".join(text),)], "text string")
        return lm.train(documents, "text", lm.count_words(documents, "text", rules)[1], rules)["class"]

    given = weights(words)
    for window in (1, 6):
        at = 5 * window
        changed = words[:at] + words[at : at + 5][::-1] + words[at + 5 :]
        assert not np.array_equal(weights(changed), given)
