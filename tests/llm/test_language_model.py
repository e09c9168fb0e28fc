"""The language model's counts against a plain loop, and its gain on held-out texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from pitwall.llm import language_model
from pitwall.llm.jobs import score_language


def test_counts_and_held_out_gain(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
             for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    seen = Counter(w for i, t in texts.items() if i not in held for w in [*t, "the end"])
    total, kinds = sum(seen.values()), len(seen)
    got = {r.doc_id: r for r in score_language(spark, path).collect()}
    assert set(got) == set(texts)
    for i, words in texts.items():
        tokens, row = [*words, "the end"], got[i]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held, len(tokens), total)
        assert row.n_known == sum(w in seen for w in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    gain = [(got[i].score - got[i].base_score) / got[i].n_tokens for i in held]
    assert np.mean(gain) > 0.05


def test_probabilities_add_up(spark):
    # Invented texts; every word that may follow "a b" is scored, and one unknown word per class.
    docs = spark.createDataFrame([("a b c d",), ("a b a b",), ("x yes",), (None,), ("",)] * 3, "text string")
    model = language_model.fit(docs)
    table = 10 ** model.table.reshape(-1, language_model.CLASSES).astype(float)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4)
    rows = [(1, "a b", 0), (1, "a b", 0), (1, "b", 0), (2, None, 0), (3, "new words 'here", 0)]
    got = language_model.score(spark.createDataFrame(rows, "doc_id long, text string, n long"), model)
    found = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.score, 9)) for r in got.collect())
    assert [f[:3] for f in found] == [(1, 2, 2), (1, 3, 3), (1, 3, 3), (2, 1, 1), (3, 4, 1)]
    assert all(f[3] < 0 for f in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(docs, language_model.fit(docs.select("text"))).collect() == []
