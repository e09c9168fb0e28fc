"""Linked documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from pitwall.llm.components import components
from pitwall.llm.similar import Rule, close_sketches, similar_documents, sketches

SCHEMA = "doc_id long, text string, set string"


def all_pairs(rows, rule):
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = rule.words
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    head = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= rule.percent * len(sets[a] | sets[b]):
                old, new = head[b], head[a]
                head = {i: new if h == old else h for i, h in head.items()}
    least = {}
    for i, h in head.items():
        least[h] = min(i, least.get(h, i))
    return {i: (len(sets[i]), least[head[i]]) for i in sets}


def made_up_rows():
    """Invented texts: families of edited copies around the threshold, chains, odd rows."""
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(3000)]
    texts = []
    for length in (1, 2, 3, 5, 12, 20, 21, 40, 90, 200, 420):
        base = [rng.choice(vocab) for _ in range(length)]
        texts.append(" ".join(base))
        for _ in range(14):
            copy = list(rng.choice([base, base, texts[-1].split(" ")]))
            for _ in range(rng.randrange(1 + length // 40 + 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocab)
            texts.append(" ".join(copy[rng.randrange(2):] or copy))
    texts += [None, "", " \n", "A b C", "a B c", texts[-1].upper(), "x " * 500]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, "clash") for i, t in zip(ids, texts)]


@pytest.mark.parametrize("rule, block", [(Rule(), 3_000_000), (Rule(5, 80), 3_000_000), (Rule(), 900)])
def test_same_components_as_all_pairs(spark, rule, block):
    rows = made_up_rows()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), rule, block_grams=block)
    want = all_pairs(rows, rule)
    assert len({c for _, c in want.values()}) < len(rows) - 40
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_long_texts_close_to_the_bound(spark):
    # Invented texts: pairs just within and just beyond a similarity of 0.8.
    rng, rows = random.Random(5), []
    for i, length in enumerate(range(400, 1900, 25)):
        base = [f"{i}w{rng.randrange(10 ** 6)}" for _ in range(length)]
        copy = list(base)
        for at in range(0, length, 45 if i % 3 else 42):
            copy[at] = "changed"
        rows += [(2 * i, " ".join(base), ""), (2 * i + 1, " ".join(copy), "")]
    want = all_pairs(rows, Rule(5, 80))
    assert 30 < sum(c != i for i, (_, c) in want.items()) < 60
    docs = spark.createDataFrame(rows, SCHEMA)
    got = similar_documents(docs, Rule(5, 80))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_chains_and_empty_tables(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (99, 98)], "a long, b long")
    assert {(r.a, r.b) for r in components(chain).collect()} \
        == {(i, 0) for i in range(1, 41)} | {(99, 98)}
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_that_share_an_id_count_by_their_own_text(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, a, ""), (1, b, ""), (2, a + " x", ""), (3, b + " x", ""), (3, b + " x", "")]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.component_id for r in got) == [1] * 5


def test_texts_that_only_share_a_phrase_stay_apart():
    # Invented sets: all hold the same phrase, and every tenth is a near copy of the one before.
    rng, sets = np.random.default_rng(3), []
    phrase = rng.integers(1 << 63, size=8, dtype=np.uint64)
    for i in range(200):
        own = rng.integers(1 << 63, size=40 + 7 * i, dtype=np.uint64)
        if i % 10 == 9:
            own = np.append(sets[-1][8 + len(sets[-1]) // 12:], own[:len(sets[-1]) // 12])
        sets.append(np.append(phrase, own))
    sizes = np.array([len(s) for s in sets])
    made = sketches(np.concatenate(sets), np.repeat(np.arange(200), sizes), sizes)
    bits = [np.frombuffer(b, np.uint64) for b in made.to_pylist()]
    pairs = close_sketches(bits, sizes, np.full(200, 2), Rule(5, 80))
    assert {tuple(sorted(p)) for p in pairs} == {(i - 1, i) for i in range(9, 200, 10)}
