"""The trie of shared turns against a plain dictionary of all prefixes (made-up chat turns)."""

import hashlib
import random
from collections import defaultdict

from fareweather.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, id string, depth string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    out, leaves, saved, children = {}, {}, {}, defaultdict(list)
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]].append(path)
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
        parent = min(members[path[:-1]]) if path else None
        found = (parent, len(members[path]), len(children[path]), leaves[path], saved[path])
        out[min(members[path]), len(path)] = found
    return out


def _turns(spark, conversations):
    rows = [(c, i, r, t, "x", None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def _nodes(trie):
    rows = trie.nodes.collect()
    found = {(r["id"], r["depth"]): (r["parent_id"], r["n_members"], r["n_children"], r["n_leaves"], r["saved_words"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_conversations_equal_a_dictionary(spark):
    rng = random.Random(3)
    said = [("user", "hello there"), ("user", "hello"), ("assistant", "hello"), ("assistant", "yes it is so"), ("", "")]
    conversations = {c * 7 - 50: [rng.choice(said[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 6))] for c in range(300)}
    conversations[5000] = [("user", "a b")] * 400  # a long one, and its copy up to the last turn
    conversations[5001] = [("user", "a b")] * 399 + [("user", "a c")]
    trie = prefix_trie.build_trie(_turns(spark, conversations))
    assert _nodes(trie) == _expected(conversations)
    ends = {(r["member"], r["id"], r["depth"]) for r in trie.ends.collect()}
    first = {}
    for name in sorted(conversations):
        for depth in range(len(conversations[name]) + 1):
            first.setdefault(tuple(conversations[name][:depth]), name)
    assert ends == {(c, first[tuple(t)], len(t)) for c, t in conversations.items()}


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_cells", lambda prefixes: 8)
    monkeypatch.setattr(prefix_trie, "HOT_NODES", 3)  # one node is joined by broadcast, the others are not
    conversations = {c: [("user", f"w{c % 3}"), ("assistant", f"w{c % 5}"), ("user", f"w{c}")] for c in range(60)}
    assert _nodes(prefix_trie.build_trie(_turns(spark, conversations))) == _expected(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    members = spark.createDataFrame([(1,), (2,), (2,), (9,)], "conv_id long")
    trie = prefix_trie.build_trie(_turns(spark, {2: [("user", "hi")]}), members=members)
    assert _nodes(trie) == _expected({1: [], 2: [("user", "hi")], 9: []})
    assert sorted(tuple(r) for r in trie.ends.collect()) == [(1, 1, 0), (2, 2, 1), (9, 1, 0)]
    digests = {(r["id"], r["depth"]): r["ends_sha256"] for r in prefix_trie.ending_digests(trie.ends).collect()}
    assert digests == {(1, 0): hashlib.sha256(b"1,9").hexdigest(), (2, 1): hashlib.sha256(b"2").hexdigest()}


def test_digests_of_many_ends_are_in_numeric_order(spark):
    ends = spark.range(-400, 3000, 3).selectExpr("id AS member", "-400L AS id", "2 AS depth")
    expected = ",".join(str(i) for i in range(-400, 3000, 3)).encode()
    assert [r["ends_sha256"] for r in prefix_trie.ending_digests(ends).collect()] == [hashlib.sha256(expected).hexdigest()]


def test_odd_turns(spark):
    rows = [
        (1, None, None, "first", "x", None), (1, 0, "user", None, "x", None), (1, 0, "user", None, "x", None),
        (2, None, "", "first", "x", None), (2, 5, "user", "", "x", None), (None, 1, "user", "no id", "x", None),
    ]
    same = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")]}
    assert _nodes(prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA))) == _expected(same)


def test_no_conversations(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
