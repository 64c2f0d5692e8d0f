"""Log-likelihood of whole documents under a gated recurrent language model.

The network has one gate per unit that weighs its old state against a new one. It is written
in numpy and trained by backpropagation truncated to windows of words; its state runs on from window to window through a document. The output softmax is factored:
first the word's class, then the word in it. Frequent words have classes of their own, where
the second factor is a softmax too. All other words are classed by their last two bytes, and
the second factor is their smoothed share of that class in the corpus, counted over all
training documents. So every word has a probability, and the network stays small.

Every task trains a copy of the network on its own documents; the copies are averaged,
weighted by the words they learned from. All documents are scored from start to end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .text import slices, utf8

ENDINGS = 32
END = np.uint64(1 << 63)  # stands for the end of a document


@dataclass(frozen=True)
class ModelRules:
    """Sizes and training settings of the network."""

    hidden: int = 32
    classes: int = 32
    class_words: int = 64
    known_words: int = 1 << 17  # most frequent words whose counts go to every task
    window: int = 24
    learn_every: int = 1  # one window in so many is learned from; the state runs through all
    streams: int = 256
    rate: float = 0.05
    rounds: int = 1
    smoothing: float = 0.1


def word_hashes(words: list[bytes]) -> np.ndarray:
    """63-bit hashes of words, whose lowest bits depend on the last two bytes only; ``END`` for the empty word."""
    last = [w[-2:] for w in words]
    endings = {e: xxh64_intdigest(e) % ENDINGS for e in set(last)}
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)
    hashes -= hashes % np.uint64(ENDINGS)
    hashes += np.fromiter(map(endings.__getitem__, last), np.uint64, len(words))
    return np.where(np.fromiter(map(len, words), np.int64, len(words)) == 0, END, hashes)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens each text has, the numbers of all tokens in order, and the hash of each number.

    Tokens are the words, with A-Z lower-cased, and one end.
    """
    lower = pc.ascii_lower(pa.array(texts, pa.binary()).view(pa.string()))
    # The space put after each text leaves an empty word behind it, which is its end.
    spaced = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(lower, "", " "))
    words = pc.ascii_split_whitespace(spaced)
    coded = words.flatten().dictionary_encode()
    # No word holds a line break; one joined text becomes Python words faster than an array does.
    distinct = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary.view(pa.binary()))
    hashes = word_hashes(pc.binary_join(distinct, b"\n")[0].as_py().split(b"\n"))
    return np.diff(words.offsets.to_numpy()).astype(np.int64), coded.indices.to_numpy(), hashes


@dataclass(frozen=True)
class Vocabulary:
    """Corpus counts: totals, the most frequent words, and the rest by class."""

    words: np.ndarray  # hashes, sorted
    counts: np.ndarray
    places: np.ndarray  # number in the network's output, or -1
    total: int
    distinct: int
    rest_total: np.ndarray  # by ending, of words without a place
    rest_distinct: np.ndarray


def count_words(documents: DataFrame, text_col: str, rules: ModelRules) -> tuple[DataFrame, Vocabulary]:
    """Counts (word, n) of all words and ends in ``documents``, and their summary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 8_000_000):
                _, numbers, words = tokens(part)
                n = np.bincount(numbers, minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    partial = documents.select(utf8(text_col).alias("text")).mapInArrow(count, "word bigint, n bigint")
    counts = partial.groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    ending = F.col("word").bitwiseAND(ENDINGS - 1)
    of_end = F.col("word") == int(END.astype(np.int64))
    by_ending = counts.groupBy(F.when(of_end, -1).otherwise(ending).alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    sums = np.zeros((2, ENDINGS + 1), np.int64)
    for row in by_ending.collect():
        sums[:, row["e"]] = row["n"], row["v"]
    # The count that about ``known_words`` words exceed; the words themselves are few enough to collect.
    share = max(0.0, 1 - rules.known_words / max(int(sums[1].sum()), 1))
    least = counts.agg(F.percentile_approx("n", share, 100_000)).first()[0] if share else 0
    top = counts.filter(of_end | (F.col("n") > F.lit(least))).toPandas()
    top = top.assign(end=top["word"] == int(END.astype(np.int64))).sort_values(["end", "n", "word"], ascending=[False, False, True])
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    places = np.where(np.arange(len(words)) < rules.classes * rules.class_words, np.arange(len(words)), -1)
    rest = sums[:, :ENDINGS].copy()
    inside = (places >= 0) & (words != END)
    np.subtract.at(rest[0], (words[inside] % ENDINGS).astype(int), n[inside])
    np.subtract.at(rest[1], (words[inside] % ENDINGS).astype(int), 1)
    order = np.argsort(words)
    return counts, Vocabulary(words[order], n[order], places[order], int(sums[0].sum()), int(sums[1].sum()), *rest)


class Network:
    """The recurrent network and its gradients. Inputs are outputs' numbers; one more means "start"."""

    def __init__(self, rules: ModelRules, vocabulary: Vocabulary):
        h, c, s = rules.hidden, rules.classes, rules.class_words
        rng, self.rules = np.random.default_rng(3), rules
        share = np.full(c * s, 1e-6)
        placed = vocabulary.places >= 0
        share[vocabulary.places[placed]] = vocabulary.counts[placed]
        of_class = np.concatenate([share.reshape(c, s).sum(1), vocabulary.rest_total + rules.smoothing])
        self.p = {
            "inputs": rng.normal(0, 0.3, (c * s + ENDINGS + 1, 2 * h)),
            "state": rng.normal(0, 0.5 / np.sqrt(h), (h, 2 * h)),
            "class": np.zeros((h, c + ENDINGS)),
            "class_bias": np.log(of_class / of_class.sum()),
            "word": np.zeros((c, h, s)),
            "word_bias": np.log(share.reshape(c, s) / share.reshape(c, s).sum(1, keepdims=True)),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.squares = {k: np.full_like(v, 1e-3) for k, v in self.p.items()}

    def run(self, x: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> np.ndarray:
        """States after each step of (steps, streams) inputs; ``fresh`` marks starts of documents."""
        return self._run(x, fresh, h)[0]

    def _run(self, x: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States as ``run`` gives them, and each step's weight of the old state next to its new one."""
        size, u = self.rules.hidden, self.p["state"]
        gates, out = self.p["inputs"].take(x, 0), np.empty((*x.shape, self.rules.hidden), np.float32)
        any_fresh = fresh.any(1).tolist()
        for t, (a, after) in enumerate(zip(gates, out, strict=True)):
            if any_fresh[t]:
                h = np.where(fresh[t][:, None], np.float32(0), h)
            a += h @ u
            np.tanh(a, out=a)
            z, n = a[:, :size], a[:, size:]
            z *= 0.5
            z += 0.5
            np.subtract(h, n, out=after)
            after *= z
            after += n
            h = after
        return out, gates

    def log_shares(self, h: np.ndarray, y: np.ndarray, grad: dict | None = None) -> np.ndarray:
        """Log probability of outputs ``y`` after states ``h`` (for words without a place: of their class).

        With ``grad`` also adds the gradients of the loss to it, those of ``h`` under "h".
        """
        classes, size = self.rules.classes, self.rules.class_words
        group = np.where(y < classes * size, y // size, y - classes * (size - 1))

        def softmax(logits: np.ndarray, target: np.ndarray) -> np.ndarray:
            """Log shares of the targets; with ``grad`` the logits become the gradients of the loss."""
            if logits.max(initial=0) > 60 or logits.min(initial=0) < -60:  # else float32 holds the exponentials as they are
                logits -= logits.max(1, keepdims=True)
            rows = np.arange(len(target))
            own = logits[rows, target]
            np.exp(logits, out=logits)
            total = logits @ np.ones(logits.shape[1], np.float32)
            if grad is not None:
                logits /= total[:, None]
                logits[rows, target] -= 1
            return own - np.log(total)

        logits = h @ self.p["class"]
        logits += self.p["class_bias"]
        out = softmax(logits, group)
        if grad is not None:
            grad["class"], grad["class_bias"] = h.T @ logits, logits.sum(0)
            grad["h"] = logits @ self.p["class"].T
        # Words with a place, sorted by class: only the products with a class's weights are taken class by class.
        order = np.argsort(group.astype(np.int16), kind="stable")
        edges = np.searchsorted(group[order], np.arange(classes + 1)).tolist()
        order = order[: edges[-1]]
        inside, weights = h.take(order, 0), self.p["word"]
        parts = [(k, slice(*edges[k : k + 2])) for k in range(classes) if edges[k] < edges[k + 1]]
        logits = self.p["word_bias"].take(group[order], 0)
        for k, at in parts:
            logits[at] += inside[at] @ weights[k]
        out[order] += softmax(logits, y[order] % size)
        if grad is not None:
            grad["word"], grad["word_bias"] = np.zeros_like(weights), np.zeros_like(self.p["word_bias"])
            back = np.empty_like(inside)
            for k, at in parts:
                grad["word"][k], grad["word_bias"][k] = inside[at].T @ logits[at], logits[at].sum(0)
                back[at] = logits[at] @ weights[k].T
            grad["h"][order] += back
        return out

    def learn(self, x: np.ndarray, y: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> np.ndarray:
        """One step of training on a window; returns the last state. Outputs below 0 are ignored."""
        size, u = self.rules.hidden, self.p["state"]
        states, gates = self._run(x, fresh, h)
        real, grad = y >= 0, {}
        self.log_shares(states[real], y[real], grad)
        back = np.zeros_like(states)
        back[real] = grad.pop("h")
        before = np.concatenate([h[None], states[:-1]], dtype=np.float32)
        before[fresh] = 0
        z, n = gates[..., :size].copy(), gates[..., size:]
        rest = 1 - z
        # The gates are replaced by their slopes, which the loop turns into gradients.
        gates[..., :size] *= rest
        gates[..., :size] *= 2 * (before - n)
        n *= n
        np.subtract(1, n, out=n)
        n *= rest
        any_fresh, ahead = fresh.any(1).tolist(), np.float32(0)
        for t in range(len(x) - 1, -1, -1):
            d, g = back[t], gates[t]
            d += ahead
            g.reshape(-1, 2, size)[:] *= d[:, None]
            ahead = g @ u.T
            d *= z[t]
            ahead += d
            if any_fresh[t]:
                ahead[fresh[t]] = 0
        gates = gates.reshape(-1, 2 * size)
        grad["state"] = before.reshape(-1, size).T @ gates
        order = np.argsort(x, axis=None)
        shown = x.ravel()[order]
        first = np.flatnonzero(np.append(True, shown[1:] != shown[:-1]))
        pairs = gates.astype(np.float32, copy=False).take(order, 0).view(np.complex64)  # two columns summed at a time
        grad["inputs"] = np.add.reduceat(pairs, first).view(np.float32)
        for k, g in grad.items():
            at = shown[first] if k == "inputs" else ...  # inputs that do not occur keep their weights
            g /= np.float32(max(real.sum(), 1) ** 0.5)
            squares = self.squares[k][at] + g * g
            self.squares[k][at] = squares
            g *= np.float32(self.rules.rate)
            g /= np.sqrt(squares)
            self.p[k][at] -= g
        return states[-1]


def streams(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Deal documents to streams of about equal length, so that many run side by side."""
    n = int(np.clip(lengths.sum() // max(lengths.max(initial=1), 1), 1, most))
    loads, out = [(0, i) for i in range(n)], [[] for _ in range(n)]
    for doc in np.argsort(-lengths, kind="stable").tolist():
        load, i = loads[0]
        out[i].append(doc)
        heapq.heapreplace(loads, (load + int(lengths[doc]), i))
    return out


def _lay_out(texts: list[bytes], v: Vocabulary, rules: ModelRules):
    """(hashes, known places, outputs, lengths, outputs by step and stream, inputs, starts, word positions)."""
    lengths, numbers, words = tokens(texts)
    total = rules.classes * rules.class_words
    known = np.minimum(np.searchsorted(v.words, words), len(v.words) - 1)
    known = np.where(v.words[known] == words, known, -1) if len(v.words) else np.full(len(words), -1)
    place = np.where(known >= 0, np.append(v.places, -1)[known], -1)
    output = np.where(place >= 0, place, total + (words % np.uint64(ENDINGS)).astype(np.int64))
    hashes, at, y = words.view(np.int64)[numbers], known.astype(np.int32)[numbers], output.astype(np.int32)[numbers]
    starts = np.cumsum(np.append(0, lengths[:-1]))
    dealt = streams(lengths, rules.streams)
    steps = max(int(lengths[s].sum()) for s in dealt)
    position = np.full((len(dealt), steps), -1, np.int32)
    fresh = np.zeros((steps, len(dealt)), bool)
    for i, docs in enumerate(dealt):
        at_step = 0
        for d in docs:
            position[i, at_step : at_step + lengths[d]] = np.arange(starts[d], starts[d] + lengths[d], dtype=np.int32)
            fresh[at_step, i] = True
            at_step += lengths[d]
    position = np.ascontiguousarray(position.T)
    shown = np.append(y, np.int32(-1))[position]
    x = np.vstack([np.zeros((1, len(dealt)), np.int32), np.maximum(shown[:-1], 0)])
    x[fresh] = total + ENDINGS
    return hashes, at, y, lengths, shown, x, fresh, position


def train(documents: DataFrame, text_col: str, vocabulary: Vocabulary, rules: ModelRules) -> dict[str, np.ndarray]:
    """Weights of the network after ``rules.rounds`` rounds over all of ``documents``."""
    weights = Network(rules, vocabulary).p
    texts = documents.select(utf8(text_col).alias("text"))
    for turn in range(rules.rounds):

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, given: dict = weights) -> Iterator[pa.RecordBatch]:
            net, seen = Network(rules, vocabulary), 0
            net.p = {k: v.copy() for k, v in given.items()}
            for batch in batches:
                for part in slices(batch.column("text"), 8_000_000):
                    *_, y, x, fresh, _ = _lay_out(part, vocabulary, rules)
                    h = np.zeros((x.shape[1], rules.hidden), np.float32)
                    for i, start in enumerate(range(0, len(x), rules.window)):
                        w = slice(start, start + rules.window)
                        if (i + turn) % rules.learn_every == 0:
                            h = net.learn(x[w], y[w], fresh[w], h)
                            seen += int((y[w] >= 0).sum())
                        else:
                            h = net.run(x[w], fresh[w], h)[-1]
            if seen:
                flat = np.concatenate([v.ravel() for v in net.p.values()]) * np.float32(seen)
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()]), pa.array([float(seen)])], ["weights", "seen"])

        def add(a: tuple, b: tuple) -> tuple:
            return a[0] + b[0], a[1] + b[1]

        size = sum(v.size for v in weights.values())
        copies = texts.mapInArrow(learn, "weights binary, seen double").rdd
        copies = copies.map(lambda r: (np.frombuffer(r["weights"], np.float32).astype(np.float64), r["seen"]))
        total, seen = copies.treeAggregate((np.zeros(size), 0.0), add, add)
        if seen:
            parts = np.split((total / seen).astype(np.float32), np.cumsum([v.size for v in weights.values()])[:-1])
            weights = {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), parts, strict=True)}
    return weights


def score(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
          rules: ModelRules = ModelRules()) -> DataFrame:
    """Log10 probabilities of every document, with the network and counts learned from the rows where ``training``.

    Returns (id, n_tokens, n_known, train_tokens, unigram_score, score): words of lower-cased
    A-Z text and one end; those seen in training; training words in all; the text's log10
    probability under smoothed word frequencies, and under the network. A NULL text counts as
    empty and has an end only. Repeated rows are scored each. Without training rows all words
    are unknown.
    """
    learned = documents.filter(training)
    counts, vocabulary = count_words(learned, text_col, rules)
    weights = train(learned, text_col, vocabulary, rules)
    id_type, smooth = documents.schema[id_col].dataType.simpleString(), rules.smoothing

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(rules, vocabulary)
        net.p = weights
        words = rules.classes * rules.class_words
        all_mass = np.log10(vocabulary.total + smooth * (vocabulary.distinct + 1))
        rest_mass = np.log10(vocabulary.rest_total + smooth * (vocabulary.rest_distinct + 1))
        known_log = np.log10(np.append(vocabulary.counts, 1) + smooth)

        def of_part(part: list[bytes]) -> list[pa.Array]:
            # On its own, so that the arrays of one part are freed before the next is laid out.
            joined, at, output, lengths, y, x, fresh, position = _lay_out(part, vocabulary, rules)
            log_share, h = np.zeros(len(joined)), np.zeros((x.shape[1], rules.hidden), np.float32)
            for start in range(0, len(x), 64):
                w = slice(start, start + 64)
                states, real = net.run(x[w], fresh[w], h), y[w] >= 0
                log_share[position[w][real]] = net.log_shares(states[real], y[w][real]) / np.log(10)
                h = states[-1]
            del x, y, fresh, position
            counted, ending = at >= 0, output - words  # below 0 for words with a place
            own = np.where(counted, known_log[at], 0.0)  # other words' counts are joined later
            log_share += np.where(ending < 0, 0.0, own - rest_mass[np.maximum(ending, 0)])
            own -= all_mass
            starts = np.cumsum(np.append(0, lengths[:-1]))
            sums = [np.add.reduceat(v, starts, dtype=kind) for v, kind in ((counted, np.int64), (own, None), (log_share, None))]
            rest = np.flatnonzero(~counted)
            ends = np.searchsorted(rest, np.append(starts, len(joined)))
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(joined[rest]))
            return [pa.array(lengths), *(pa.array(v) for v in sums), others]

        for batch in batches:
            done = 0
            for part in slices(batch.column("text"), 8_000_000):
                columns = [batch.column(c).slice(done, len(part)) for c in ("id", "row")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *of_part(part)],
                    ["id", "row", "n_tokens", "n_known", "unigram_score", "score", "others"],
                )
                done += len(part)

    texts = documents.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), utf8(text_col).alias("text"))
    schema = f"id {id_type}, row bigint, n_tokens bigint, n_known bigint, unigram_score double, score double, others array<bigint>"
    scored = texts.mapInArrow(run, schema).checkpoint()
    n = F.coalesce("n", F.lit(0))
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(n + smooth)).alias("log_counts"), F.count("n").alias("known"))
    )
    extra = F.coalesce("log_counts", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (F.col("unigram_score") + extra).alias("unigram_score"),
        (F.col("score") + extra).alias("score"),
    )
