"""The language model against counts in plain Python, finite differences and held-out texts.

All texts are made up.
"""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from clinstar.llm import language_model as lm
from clinstar.llm import queries

ODD = [None, "", " \t\n", "One", "one ONE É é", "a\x1cb c\x0bd", "rare" * 200 + " rare" * 3, "same text", "same text"]


def _texts():
    """Two languages without common words, in which pairs of words alternate."""
    rng = random.Random(4)
    words = [[f"{a}{b}{c}" for a in start for b in "aeiou" for c in "nrst"] for start in ("bdfg", "klmp")]
    out = list(ODD)
    for i in range(300):
        own = words[i % 2]
        text = []
        for _ in range(rng.randrange(5, 60)):
            place = rng.randrange(0, len(own), 2)
            text += own[place:place + 2]
        out.append(" ".join(text))
    return out + ["kan kar " * 20_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(i, t, 1.0) for i, t in enumerate(_texts())] + [(20, "bar", 1.0)] * 2 + [(None, "kan", 1.0)]
    path = str(tmp_path_factory.mktemp("model"))
    spark.createDataFrame(rows, "doc_id long, text string, score double").write.parquet(
        f"{path}/documents.parquet")
    return path, rows


def _expected(rows):
    def tokens(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text, _ in rows if not held(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        yield i, held(i), len(own), sum(counts[t] > 0 for t in own), n, base


def test_counts_are_exact_and_the_model_beats_them(spark, folder):
    path, rows = folder
    found = queries.document_likelihoods(spark, path).collect()
    key = lambda r: (str(r[0]), r[2], r[3])
    found, expected = sorted(map(tuple, found), key=key), sorted(_expected(rows), key=key)
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert np.allclose([r[5] for r in found], [r[5] for r in expected])
    assert all(math.isfinite(r[6]) and r[6] < 0 for r in found)
    unseen = [r for r in found if r[1] and r[2] > 10]
    assert len(unseen) > 30
    assert np.mean([r[6] > r[5] for r in unseen]) > 0.9
    assert sum(r[6] - r[5] for r in unseen) / sum(r[2] for r in unseen) > 0.1


def test_no_documents_and_no_training_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train(empty)
    assert lm.score(empty, model).count() == 0
    row = lm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and math.isfinite(row.score)


def test_a_large_corpus_is_learned_from_whole(spark, monkeypatch):
    """With this pace every corpus counts as large, and is read once."""
    monkeypatch.setattr(lm, "PACE", 1)
    rng = random.Random(6)
    pairs = [f"{a}{b}a {a}{b}o" for a in "bdfgklmp" for b in "aeiou"]
    texts = [(i, " ".join(rng.choices(pairs, k=40))) for i in range(2500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    told = lm.score(docs.limit(200), lm.train(docs)).agg({"score": "sum", "base_score": "sum",
                                                         "n_tokens": "sum"}).first().asDict()
    gain = (told["sum(score)"] - told["sum(base_score)"]) / told["sum(n_tokens)"]
    assert gain > 0.2


def _known(words=1500):
    names = [b""] + [b"w%d" % i for i in range(words)]
    counts = np.arange(len(names), 0, -1)
    return lm.Vocabulary(names, counts, int(counts.sum()), len(names),
                         np.full(lm.ENDINGS, 50), np.full(lm.ENDINGS, 20))


def test_slopes_equal_finite_differences():
    rng = np.random.default_rng(0)
    net = lm.Network(lm.Network.initial(_known()).flat.astype(np.float64))
    inputs = rng.integers(0, lm.WORDS + lm.ENDINGS, (6, 4))
    targets = rng.integers(0, lm.WORDS + lm.ENDINGS, 24)
    inputs[3, 1] = 0
    start = np.zeros((4, lm.STATE))

    def loss():
        states, _ = net.read(inputs, start)
        return -net.predict(states.astype(np.float64).reshape(-1, lm.STATE), targets)[0].sum()

    slope, notes = lm.Network(np.zeros(lm.Network.SIZE)), []
    states, _ = net.read(inputs, start, notes)
    _, back = net.predict(states.astype(np.float64).reshape(-1, lm.STATE), targets, slope)
    net._trace_back(inputs, notes, back.reshape(states.shape), slope)
    for place in np.argsort(-np.abs(slope.flat))[::400][:12]:
        kept, step = net.flat[place], 1e-2
        net.flat[place] = kept + step
        above = loss()
        net.flat[place] = kept - step
        measured = (above - loss()) / (2 * step)
        net.flat[place] = kept
        assert measured == pytest.approx(slope.flat[place], rel=0.02, abs=1e-3)


def test_chances_of_all_units_sum_to_one():
    net = lm.Network.initial(_known())
    state = np.random.default_rng(1).normal(0, 0.5, (1, lm.STATE)).astype(np.float32)
    units = np.arange(lm.WORDS + lm.ENDINGS)
    told, _ = net.predict(np.repeat(state, len(units), axis=0), units)
    assert np.exp(told).sum() == pytest.approx(1, abs=1e-3)


def test_documents_are_scored_alike_alone_and_together():
    rng = np.random.default_rng(5)
    net = lm.Network.initial(_known())
    texts = [np.append(rng.integers(1, lm.WORDS + lm.ENDINGS, n), 0) for n in (0, 1, 31, 32, 33, 500, 7)]
    together = net.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    alone = [net.score(t, np.array([len(t)]))[0] for t in texts]
    assert np.allclose(together, alone, rtol=1e-4)


def test_chances_are_worked_out_in_small_blocks():
    """All chances of a long row of units at once would leave the processor's cache."""
    net = lm.Network.initial(_known())
    units = np.full(50_000, lm.WORDS + 3)
    states = np.zeros((len(units), lm.STATE), dtype=np.float32)
    tracemalloc.start()
    try:
        net.predict(states, units)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < len(units) * lm.CLASSES * 4
