"""Nearest neighbours against brute force."""

import os

import numpy as np

from pitwall.llm.jobs import nearest_vectors
from pitwall.llm.neighbours import CollisionIndex, nearest


def brute(rows, query, k=10):
    at = dict(rows)[query]
    far = sorted((float(np.sqrt(((np.array(v, float) - at) ** 2).sum())), i)
                 for i, v in rows if i != query and len(v) == len(at))
    return far[:k]


def test_recall_over_all_given_vectors(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in
            spark.read.parquet(f"{path}/embeddings.parquet").filter("embedding is not null").collect()]
    got = {}
    for r in nearest_vectors(spark, path).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i, _ in rows if i % 100 == 0}
    right = total = 0
    for query, found in got.items():
        want = brute(rows, query)
        assert [f[0] for f in sorted(found)] == list(range(1, 11))
        assert all(abs(f[2] - w[0]) < 1e-9 for f, w in zip(sorted(found), want)
                   if f[1] == w[1])
        right += len({f[1] for f in found} & {i for _, i in want})
        total += 10
    assert right >= 0.9 * total


def test_copies_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(1, 40)]
    rows += [(100, [1.0, 2.0, 3.0]), (101, None), (102, [0.0] * 3), (103, [nan, 1.0, 1.0]),
             (104, [inf, 1.0, 1.0]), (105, [None, 1.0, 1.0]), (106, []), (200, [1.0, 2.0]),
             (300, [5.0, 1.0]), (400, [9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(df, df.filter("vec_id >= 100"), k=3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) \
        == [(100, 1, 1), (100, 2, 2), (100, 3, 3), (200, 1, 300), (300, 1, 200)]
    assert nearest(df.limit(0), df.limit(0)).collect() == []


def test_most_vectors_are_never_verified():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((8_000, 32)) + 3 * rng.standard_normal((20, 32))[np.arange(8_000) % 20]
    index = CollisionIndex(np.arange(8_000), vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            read.append(len(rows))
            return np.asarray(self)[rows]

    index.vectors = vectors.view(Counted)
    found = index.search(np.arange(50), vectors[:50], 10)
    right = sum(len(set(near) & {i for _, i in brute(list(enumerate(vectors)), q)}) for q, (near, _) in enumerate(found))
    assert right >= 450 and sum(read) < 50 * 8_000 / 3
