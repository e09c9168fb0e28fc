"""Benchmark leaks: given ones against a plain search, and made-up paraphrases."""

import os
import random

from hypothesis import given
from hypothesis import strategies as st

from pitwall.llm.jobs import find_benchmark_leaks
from pitwall.llm.leaks import common_length, drop_leaks, find_leaks

SCHEMA = "doc_id long, text string, item_id string"


@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = _next(row, x, b)
    assert common_length(a, b) == row[-1]


def _next(row, x, b):
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(row[j + 1], out[-1]))
    return out


def test_all_given_leaks_are_found(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    items = [" ".join(r.text.split()) for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    items = [i for i in items if len(i.split()) > 7]
    texts = {r.doc_id: " ".join((r.text or "").split())
             for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    want = {i for i, text in texts.items() if any(item in text for item in items)}
    got = {r.doc_id for r in find_benchmark_leaks(spark, path).collect()}
    assert len(want) > 50
    assert len(want - got) <= 0.01 * len(want) and len(got - want) <= 0.05 * len(want)


def test_paraphrases_and_odd_rows(spark):
    rng = random.Random(2)
    vocab = [f"word{i}" for i in range(4000)]
    prose = lambda n: [rng.choice(vocab) for _ in range(n)]
    item = prose(40)
    changed = [w if i % 6 else rng.choice(vocab) for i, w in enumerate(item)]
    rows = [(i, " ".join(prose(300)), "x") for i in range(100)]
    rows += [(200, " ".join(prose(100) + changed + prose(100)), "x"),
             (201, " ".join(prose(11) + item), "x"), (201, " ".join(prose(11) + item), "x"),
             (202, None, "x"), (203, "", "x"), (204, " ".join(item[:12] + prose(90)), "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    tests = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (4, "")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == {(200, 1), (201, 1)}
    kept = drop_leaks(docs, tests)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert find_leaks(docs.limit(0), tests).collect() == [] == find_leaks(docs, tests.limit(0)).collect()


def test_short_items_inside_prose(spark, data_root):
    """Copies are found whatever the item's length, verbatim and with two words in five replaced."""
    path, rng = os.path.join(data_root, "sf0.1"), random.Random(5)
    docs = spark.read.parquet(f"{path}/documents.parquet").filter("length(text) > 1500").limit(1600)
    texts = [r.text.split() for r in docs.select("text").collect()]
    items = [r.text.split() for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    cut, rows, want = [], [], {}
    for n, text in enumerate(texts):
        length = (8, 10, 15, 20)[n % 4]
        item = n // 8 % len(items) * 4 + n % 4
        words = items[item // 4][:length]
        changed = n // 4 % 2 == 1
        if changed:
            # Made-up paraphrase: the last five words stay, and three in five of all.
            free = rng.sample(range(len(words) - 5), min(len(words) - 5, int(0.4 * len(words))))
            words = [f"other{i}" if i in free else w for i, w in enumerate(words)]
        at = rng.randrange(60, 150)
        rows.append((n, " ".join(text[:at] + words + text[at:])))
        want.setdefault((length, changed), set()).add((n, item))
    for i, words in enumerate(items):
        cut += [(i * 4 + k, " ".join(words[:length])) for k, length in enumerate((8, 10, 15, 20))]
    got = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
           spark.createDataFrame(cut, "item_id long, text string")).collect()}
    missed = {kind: len(pairs - got) for kind, pairs in want.items()}
    assert len(want) == 8 and not any(missed.values()), missed
