"""Corpus operators against brute-force versions on small rows, all made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareweather.llm import embeddings, language, licenses, packing, queries, repetition, simhash, toxicity
from fareweather.llm.graph import connected_components

COLUMNS = "doc_id long, text string, source string, id string, row string"  # the last two clash with inner names


def docs(spark, texts, ids=None, source="s"):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, source, "x", None) for i, t in zip(ids, texts, strict=True)], COLUMNS)


def prose(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(20)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowded", [0, 64])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(1)
    base = [prose(rng, 200, [f"w{i}" for i in range(500)]) for _ in range(12)]
    texts = base + [t.replace(" ", "  ", 3) for t in base[:4]] + [t + " more" * k for t in base for k in (1, 2, 3)]
    texts += [None, "", " \n", "One two", "one TWO", "a"]
    prints = [simhash.text_fingerprint((t or "").encode()) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r["id"]: r["component"] for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    kept = simhash.keep_one_of_each(docs(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))
    assert kept.columns == ["doc_id", "text", "source", "id", "row"]


def test_one_row_of_a_group_without_ids_or_with_repeated_rows_stays(spark):
    df = docs(spark, ["a b c d", "a b c d", "a b c d", "x y z", "x y z"], ids=[5, 5, None, None, None])
    assert sorted((r["doc_id"] or -1, r["text"]) for r in simhash.keep_one_of_each(df).collect()) == [(-1, "x y z"), (5, "a b c d")]
    assert simhash.keep_one_of_each(df.limit(0)).count() == 0


def test_longest_repeats_equal_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(60):
        words = np.append(rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 50)), 10**6)
        expected = [
            max(next(k for k in range(len(words)) if words[i + k] != words[j + k] or max(i, j) + k == len(words) - 1)
                for j in range(len(words)) if j != i) for i in range(len(words))
        ]
        assert repetition.longest_repeats(words).tolist() == [n if n >= 4 else 0 for n in expected]


def test_repetitive_and_short_texts_go_and_plain_ones_stay(spark):
    rng = random.Random(2)
    plain = prose(rng, 300, [f"w{i}" for i in range(400)])
    half = prose(rng, 60, [f"w{i}" for i in range(400)])
    texts = [plain, f"{half}\n{half}", "short text", "", None, "é # x\n\né # x\n" + plain]
    df = docs(spark, texts)
    assert sorted(r["doc_id"] for r in repetition.keep_well_formed(df).collect()) == [0, 5]
    m = [r[0] for r in df.orderBy("doc_id").select(repetition.measures("text")).collect()]
    assert (m[1].words, m[1].window_words, m[1].longest, m[1].dup_lines) == (120, 120, 60, 1)
    assert (m[5].words, m[5].chars, m[5].symbols, m[5].dup_lines) == (306, len(plain.replace(" ", "")) + 6, 2, 1)
    assert tuple(m[3]) == tuple(m[4]) == (0,) * 7


def test_toxic_words_are_learned_and_found_in_new_texts(spark):
    rng = random.Random(3)
    words, bad = [f"w{i}" for i in range(300)], ["nasty", "awful"]
    texts = [prose(rng, 50, words) + (f" {rng.choice(bad)}, {rng.choice(bad)}!" if i % 4 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs(spark, texts), labels)
    found = docs(spark, texts).filter("doc_id >= 400").select("doc_id", (toxicity.score(model, "text") >= 0.5).alias("t")).collect()
    assert sum(r["t"] == (r["doc_id"] % 4 == 0) for r in found) >= 190
    scores = [r[0] for r in docs(spark, [None, "", "w1"]).select(toxicity.score(model, "text")).collect()]
    assert all(0 <= s < 0.5 for s in scores)
    nothing = toxicity.train(docs(spark, texts), labels.limit(0))
    assert docs(spark, ["a"]).select(toxicity.score(nothing, "text")).first()[0] == 0.5


def test_packing_places_every_word_once_without_conflicts(spark):
    rng = random.Random(4)
    texts = [" ".join(["w"] * rng.choice([0, 3, 9, 30, 75])) for _ in range(200)] + [None]
    rules = packing.PackingRules(capacity=32, per_source=3, task_documents=50)
    rows = packing.pack(docs(spark, texts), rules=rules).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append(r)
    for i, t in enumerate(texts):
        spans = sorted((r["first_word"], r["n_words"]) for r in rows if r["id"] == i)
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) == len((t or "").split()) + 1
    for held in sequences.values():
        places = sorted((r["start"], r["n_words"]) for r in held)
        assert all(a + n <= b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 32
        assert len({texts[r["id"]] or "" for r in held}) == len(held) <= 3
    assert packing.pack(docs(spark, []), rules=rules).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    text = prose(random.Random(9), 200, [f"w{i}" for i in range(400)])
    copies = [text, text.upper(), text.replace(" ", "  ", 3), text + "\n"]
    docs(spark, copies).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["n_words"]) for r in rows) == [(i, 201) for i in range(4)]
    assert len({r["sequence_id"] for r in rows}) == 4


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    lexicon = {"aa": ["the", "of", "and", "with"], "bb": ["der", "und", "nicht", "für"]}
    df = docs(spark, [prose(rng, 40, lexicon["ab"[i % 2] * 2]) for i in range(60)])
    df = df.withColumn("lang", F.when(F.col("doc_id") < 40, F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")))
    profiles = language.learn_profiles(df)
    got = df.select("doc_id", language.identify(profiles, "text").alias("f")).collect()
    assert all(r.f.lang == "ab"[r.doc_id % 2] * 2 and 0 <= r.f.score <= 1 for r in got)
    odd = docs(spark, [None, "", "12 !?"]).select(language.identify(profiles, "text").alias("f")).collect()
    assert [tuple(r.f) for r in odd] == [("und", 0.0)] * 3


def test_licence_phrases_and_changed_notices(spark):
    texts = ["All rights reserved. x CC-BY all RIGHTS reserved", "Licensed under the (new) Apache License, Version 2.0", "all rights", None]
    got = {r["id"]: r for r in licenses.scan(docs(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_places, got[0].first_word, got[0].last_word) == (9, 3, 0, 6)
    assert got[0].phrase_labels == ["cc-by", "reserved"]
    assert got[1].notice_labels == ["apache-2.0"] and got[1].share < 1 and got[1].n_places == 0
    assert got[2].share == 0 and got[3].n_words == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 64))
    x[100:200] = x[:100] + rng.normal(size=(100, 64)) * rng.uniform(0, 0.3, (100, 1))
    x[200:230] = x[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, ""), (901, [0.0] * 64, ""), (902, [float("nan")] * 64, ""), (903, [None] * 64, "")]
    got = {r["id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all((got[i].n_links, got[i].component) == (0, i) for i in range(900, 904))


def test_links_of_tight_groups_are_counted_exactly(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(2, 64))
    base[1] = base[0] + 0.58 * base[1]  # some links between the groups, not all
    x = np.repeat(base, 150, 0) + rng.normal(size=(300, 64)) * 0.08
    x = np.concatenate([x, x[:5], rng.normal(size=(50, 64))])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = {r["id"]: r for r in embeddings.near_duplicates(rows).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    assert 0 < links[:150, 150:300].sum() < 150 * 150
    assert [got[i].n_links for i in range(355)] == (links.sum(1) - 1).tolist()
    assert [got[i].component for i in range(355)] == [0] * 305 + list(range(305, 355))


def test_vectors_link_within_their_length_whatever_others_have(spark):
    rng = np.random.default_rng(10)
    rows = []
    for size in (64, 64, 3, 65):
        x = rng.normal(size=size)
        rows += [x.tolist(), (x * 2 + rng.normal(size=size) * 0.01).tolist()]
    rows.append([1.0] * 100)
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["id"]: (r["n_links"], r["component"]) for r in embeddings.near_duplicates(frame).collect()}
    assert got == {**{i: (1, i - i % 2) for i in range(8)}, 8: (0, 8)}


def test_lattice_points_are_nearest():
    x = np.random.default_rng(7).normal(size=(200, 8)) * 2
    own = embeddings.nearest_point(x)
    around = own[:, None] + embeddings._shortest()
    assert (((x - own) ** 2).sum(1)[:, None] <= ((x[:, None] - around) ** 2).sum(2) + 1e-9).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pieces_are_the_best_and_decode_exactly(spark):
    from fareweather.llm import sentencepieces as sp

    pieces = sp.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello  world\n\nagain", "", None, " lead and trail ", "▁ ▁x", "\t\u0000é𝄞漢字 the the", "the theory then"]
    encoded = sp.encode(docs(spark, texts), pieces)
    got = {r["id"]: r for r in encoded.select("id", "ids", sp.decode("ids", pieces).alias("text")).collect()}
    assert [got[i]["text"] for i in range(len(texts))] == texts
    score = {t: s for i, (t, s) in enumerate(zip(pieces.texts, pieces.scores, strict=True)) if i not in pieces.special and i not in pieces.byte_ids}
    worst = min(pieces.scores) - sp.UNKNOWN_COST
    for text in ("Hello  world\n\nagain", "the theory then"):
        marked = " " + text
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[s] + score.get(marked[s:end], worst if end - s == 1 else -1e18) for s in range(max(0, end - 20), end)))
        ids = got[texts.index(text)]["ids"]
        assert sum(worst if i in pieces.byte_ids else pieces.scores[i] for i in ids) == pytest.approx(best[-1])
