"""Address verdicts against a plain version that tries every split of a name. All addresses are made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from fareweather.llm import url_filter
from fareweather.llm.url_filter import Rule

TEXTS = ["the best garden of the town", "Casino bonus, casino win", "a garden a day", "win the bonus", "caf\u00e9 the", None, ""]
ADDRESSES = "page_id long, url string, host string"  # the last clashes with a name used inside


def _pages(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], ADDRESSES)


def _counts(spark, texts=TEXTS):
    return url_filter.count_words(spark.createDataFrame([(t,) for t in texts], "t string"), "t")


def _every_split(name):
    for cuts in product((False, True), repeat=len(name) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(name)]
        yield [name[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _best_split(name, counts):
    total = sum(counts.values())
    cost = {w: math.log(n / total) for w, n in counts.items()}
    return max(_every_split(name), key=lambda ws: sum(cost.get(w, -math.log(total) - 2.5 * len(w)) for w in ws))


def test_longest_rule_decides(spark):
    rules = [Rule("allow", "org"), Rule("block", "a.org", "/x")]
    pages = _pages(spark, ["http://A.org/xy?q", "http://ba.org/xy", "http://s.a.org/", "http://org", "nothing", None])
    got = {r["id"]: r for r in url_filter.judge(pages, rules, _counts(spark)).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(3)] == [("a.org/x", "block"), ("org/", "allow"), ("org/", "allow")]
    assert (got[3].host, got[3].path, got[3].rule) == ("org", "", None) and (got[5].host, got[5].path) == ("", "")


def test_scores_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["the", "best", "garden", "casino", "bonus", "win", "zq", "caf\u00e9"]
    rules = [Rule("block", "net", "/casino"), Rule("allow", "net"), Rule("block", "info")]
    urls = [
        f"http://{''.join(rng.choices(words, k=2))}.{rng.choice(['net', 'info', 'com'])}/{rng.choice(words)}/{rng.choice(words)}-1"
        for _ in range(150)
    ] + ["", None, "http://1.2.3.4/7"]
    counts = Counter(w for t in TEXTS for w in re.findall(r"[^\W\d_]+", (t or "").lower()))
    read, seen = [], {"block": Counter(), "allow": Counter()}
    pages = {"block": 0, "allow": 0}
    got = url_filter.judge(_pages(spark, urls), rules, _counts(spark)).orderBy("id").collect()
    for row in got:
        found = [("host", w) for name in re.findall(r"[^\W\d_]+", row.host) for w in _best_split(name, counts)]
        read.append(found + [("path", w) for w in re.findall(r"[^\W\d_]+", row.path.lower())])
        if row.rule:
            seen[row.verdict].update(read[-1])
            pages[row.verdict] += 1
    known = set(seen["block"]) | set(seen["allow"])
    assert known and min(pages.values()) > 10

    def log_odds(words):
        odds = math.log((pages["block"] + 0.5) / (pages["allow"] + 0.5))
        for w in filter(known.__contains__, words):
            share = [(seen[v][w] + 0.5) / (seen[v].total() + 0.5 * len(known)) for v in ("block", "allow")]
            odds += math.log(share[0] / share[1])
        return odds

    for row, found in zip(got, read, strict=True):
        assert row.block_score == pytest.approx(1 / (1 + math.exp(-log_odds(found))))
        if row.rule is None:
            assert row.verdict == ("block" if row.block_score > 0.5 else "allow")


def test_verdicts_carry_over_to_hosts_without_a_rule(spark):
    rng = random.Random(5)
    bad, good = ["casino", "bonus", "jackpot", "poker", "spins"], ["garden", "river", "school", "museum", "bakery"]
    hosts = [("".join(rng.sample(kind, 2)) + f"{i}.com", kind is bad) for i in range(60) for kind in (bad, good)]
    rules = [Rule("block" if is_bad else "allow", h) for h, is_bad in hosts[:60]]
    texts = [" ".join(rng.choices(bad + good + ["the", "a"], k=200))]
    got = url_filter.judge(_pages(spark, [f"https://{h}/" for h, _ in hosts]), rules, _counts(spark, texts)).orderBy("id").collect()
    held_out = [(r.verdict == "block") == is_bad for r, (_, is_bad) in zip(got, hosts, strict=True) if r.rule is None]
    assert len(held_out) == 60 and sum(held_out) >= 57


def test_rare_words_and_very_long_names_are_split(spark):
    # One rare word among many frequent ones, and a run of letters longer than any label may be.
    texts = [" ".join(f"{a}{b}x" for a in "abcdefghij" for b in "klmnopqrst") * 3 + " alphabet alpha alpha bet bet"]
    names = spark.createDataFrame([("alphabet",), ("zzalpha",)], "name string")
    got = {r["name"]: r["words"] for r in url_filter.split_names(names, _counts(spark, texts)).collect()}
    assert got == {"alphabet": ["alphabet"], "zzalpha": ["zz", "alpha"]}
    hosts = spark.createDataFrame([("a" * 20_000,), ("",), ("1.2",)], "host string")
    rows = url_filter.words_of_hosts(hosts, _counts(spark, texts)).collect()
    assert len(rows) == 1 and sum(map(len, rows[0]["host_words"])) == 20_000
