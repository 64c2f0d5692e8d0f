"""Corpus operators against plain versions written out here. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fareweather.llm import language, licenses, packing, repetition, simhash, toxicity
from fareweather.llm.text import WordHashes, plain_words


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_fingerprints_equal_bit_by_bit_votes():
    rng = random.Random(1)
    for size in (0, 1, 2, 3, 4, 50):
        text = " ".join(rng.choice(["One", "two", "\u00c9t\u00e9", "x"]) for _ in range(size))
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text.encode()) % 2**64 == expected


@pytest.mark.parametrize("at_least", [1, 2, 4])
def test_short_repeats_are_found_when_asked_for(at_least):
    rng = np.random.default_rng(2)
    for _ in range(30):
        words = [*rng.integers(0, 5, rng.integers(1, 30)).tolist(), 10**6]
        n = len(words)
        expected = [max((k for k in range(n - i) for j in range(n - k + 1) if j != i and words[i : i + k] == words[j : j + k]), default=0) for i in range(n)]
        found = repetition.longest_repeats(np.array(words), at_least)
        assert found.tolist() == [k if k >= at_least else 0 for k in expected]


def test_low_settings_count_short_repeats():
    text = b"a b c 1 a b c 2 a b c 3"
    assert repetition.measure([text], repetition.RepetitionRules(min_repeat=3))[0, 5:].tolist() == [9, 3]
    assert repetition.measure([text], repetition.RepetitionRules())[0, 5:].tolist() == [0, 0]


def test_licence_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    some = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "x"]
    texts = ["".join(rng.choice(some) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    for row in licenses.scan(_docs(spark, texts)).collect():
        words = re.findall("[a-z0-9]+", texts[row.id].lower())
        places = [
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_places) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.phrase_labels == sorted({label for _, label in places})


def test_packing_takes_the_tightest_sequence_without_a_conflict():
    rng = np.random.default_rng(4)
    rules = packing.PackingRules(capacity=40, per_source=2)
    lengths, sources, clusters = rng.integers(1, 41, 300), rng.integers(0, 6, 300), rng.integers(0, 50, 300)
    held: dict[int, list[int]] = {}
    for doc, _, _, n, sequence, start in packing.pack_group(lengths, sources, clusters, rules).tolist():

        def fits(docs, doc=doc, n=n):
            same_source = sum(sources[d] == sources[doc] for d in docs)
            return sum(lengths[docs]) + n <= 40 and clusters[doc] not in clusters[docs] and same_source < 2

        rooms = [40 - sum(lengths[docs]) for docs in held.values() if fits(docs)]
        chosen = held.setdefault(sequence, [])
        assert start == sum(lengths[chosen])
        assert (40 - start == min(rooms)) if rooms else not chosen
        chosen.append(doc)
    assert sum(map(len, held.values())) == 300


def _ranked_grams(text, places):
    """N-grams of one to three bytes within words and across their ends, most frequent first."""
    data = b" " + b" ".join(text.lower().encode().translate(language.LETTERS).split()) + b" "
    grams = Counter(data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1) if data[i : i + n] != b" ")
    # Equal counts stand in the order of the bytes read as one number.
    return sorted(grams, key=lambda g: (-grams[g], int.from_bytes(g)))[:places]


def test_languages_equal_plain_out_of_place_distances(spark):
    rng = random.Random(5)
    letters = {"aa": "aeinrst", "bb": "aeioulm", "cc": "\u00e4\u00f6ensdt"}

    def text(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(1, 6))) for _ in range(n))

    known = [(i, text(lang, 80), lang) for i, lang in enumerate(letters)]
    rules = language.ProfileRules(places=60)
    profiles = language.learn_profiles(spark.createDataFrame(known, "doc_id long, text string, lang string"), rules=rules)
    plain = {lang: _ranked_grams(t, 60) for _, t, lang in known}
    texts = [text(rng.choice(list(letters)), rng.randint(1, 12)) for _ in range(80)]
    for text_, row in zip(texts, _docs(spark, texts).orderBy("doc_id").select(language.identify(profiles, "text").alias("f")).collect(), strict=True):
        own = _ranked_grams(text_, 60)
        away = {lang: sum(abs(p.index(g) - i) if g in p else 60 for i, g in enumerate(own)) for lang, p in plain.items()}
        best = min(away, key=lambda lang: (away[lang], lang))
        assert row.f.lang == best and row.f.score == pytest.approx(1 - away[best] / (60 * len(own)))


def test_toxicity_learning_equals_the_update_rule_one_number_at_a_time():
    rng = np.random.default_rng(6)
    rules = toxicity.FtrlRules(buckets=12, l1=0.3)
    model, z, n = toxicity.Ftrl(rules), [0.0] * 13, [0.0] * 13

    def weight(i):
        rate = (rules.beta + math.sqrt(n[i])) / rules.alpha + rules.l2
        return 0.0 if abs(z[i]) <= rules.l1 else -(z[i] - math.copysign(rules.l1, z[i])) / rate

    for _ in range(200):
        found = [*np.flatnonzero(rng.random(12) < 0.3).tolist(), 12]
        label = int(0 in found)
        w = {i: weight(i) for i in found}
        gradient = 1 / (1 + math.exp(-sum(w.values()))) - label
        for i in found:
            z[i] += gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / rules.alpha * w[i]
            n[i] += gradient**2
        model.learn(np.array(found), label)
    assert model.weights(slice(None)) == pytest.approx([weight(i) for i in range(13)]) and weight(0) > 0


def test_toxicity_scores_add_up_the_weights_of_distinct_features(spark):
    rng, hashes = np.random.default_rng(7), WordHashes()
    weights = rng.normal(size=64)
    model = toxicity.ToxicityModel(64, np.arange(64), weights, -0.5)
    texts = ["a b c a b", "One", "", None, "x y " * 30]
    got = [r[0] for r in _docs(spark, texts).orderBy("doc_id").select(toxicity.score(model, F.col("text"))).collect()]
    for text, score in zip(texts, got, strict=True):
        found = set(toxicity.features(plain_words((text or "").encode()), hashes, 64).tolist())
        assert score == pytest.approx(1 / (1 + math.exp(0.5 - sum(weights[i] for i in found))))


def test_remembered_hashes_stay_within_their_room():
    hashes = WordHashes(room=10_000)
    for i in range(500):
        word = b"%d" % i * 50
        assert hashes[word] == xxh64_intdigest(word) and sum(map(len, hashes)) <= 10_000
