"""Repeated passages against a plain loop over all windows."""

import hashlib
import random
import re

from pitwall.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, span string"


def expected(rows, length):
    seen, out = {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    for i in sorted(words):
        w, gone = words[i], set()
        for k in range(len(w) - length + 1):
            if seen.setdefault(tuple(w[k:k + length]), (i, k)) != (i, k):
                gone.update(range(k, k + length))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def made_up_rows():
    """Invented texts: shared passages, copies, edited copies, loops, odd and empty texts."""
    rng = random.Random(5)
    vocab = [f"w{i}é" for i in range(40)]
    shared = [[rng.choice(vocab) for _ in range(n)] for n in (19, 20, 21, 45)]
    texts = []
    for i in range(60):
        parts = [[rng.choice(vocab) for _ in range(rng.randrange(30))]]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(shared), [rng.choice(vocab) for _ in range(rng.randrange(8))]]
        texts.append(rng.choice([" ", "\n", " \t "]).join(sum(parts, [])))
    texts += [texts[3], texts[4] + " x", None, "", " \n", "a b " * 60, "z " * 19, "z " * 30,
              "  one two", " ".join(sum(shared, []) * 40)]
    return [(i * 7 % 101, t, "clash") for i, t in enumerate(texts)]


def test_equals_a_loop_over_all_windows(spark):
    rows = made_up_rows()
    for length in (20, 6):
        # A row that comes twice is no earlier than itself.
        got = remove_repeats(spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(5),
                             length=length)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} \
            == expected(rows, length)
    digest = remove_repeats(spark.createDataFrame(rows, SCHEMA), digest=True).collect()
    want = expected(rows, 20)
    assert {r.doc_id: r.kept_sha256 for r in digest} \
        == {i: hashlib.sha256(w[2].encode()).hexdigest() for i, w in want.items()}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
