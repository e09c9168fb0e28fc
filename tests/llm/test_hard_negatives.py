"""Hard negatives against a plain search of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives
from pitwall.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute(rows, every=5):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in (i for i in usable if i % every == 0):
        label, a = usable[anchor]
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, (_, v) in usable.items()
                        if i != anchor and len(v) == len(a))
        for p, positive in [s for s in scored if usable[s[1]][0] == label][:5]:
            fits = [s for s in scored if usable[s[1]][0] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("sizes", [(32_000, 2_048), (60, 16)])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_LIST", sizes[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", sizes[0])
    monkeypatch.setattr(hard_negatives, "STEP", sizes[1])
    rng = np.random.default_rng(2)
    nan, inf = float("nan"), float("inf")
    # Copies of one vector under two labels give ties; the last rows are unusable or of other lengths.
    vectors = (rng.standard_normal((400, 6)) * 0.3 + 0.2).tolist() + [[0.25] * 6] * 60
    rows = [(i, v, i % 3 if i < 400 else i % 2, "clash") for i, v in enumerate(vectors)]
    rows += [(500, None, 1, ""), (505, [nan] * 6, 1, ""), (510, [inf, 1.0], 1, ""), (515, [None, 1.0], 1, ""),
             (520, [0.1] * 6, None, ""), (525, [0.0] * 6, 1, ""), (530, [1.0, 2.0], 1, ""),
             (531, [1.0, 1.0], 1, ""), (532, [1.0, 0.5], 0, ""), (535, [], 0, ""), (536, [], 0, ""), (537, [], 1, "")]
    random.Random(1).shuffle(rows)
    got = mine_hard_negatives(spark.createDataFrame(rows + rows[:9], SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute(rows)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_stops_before_it_has_met_all_rows():
    rng = np.random.default_rng(4)
    vectors = (rng.standard_exponential((20_000, 3)) * 256).astype(np.int64)
    lists = SortedLists(np.arange(20_000), np.zeros(20_000, np.int64), vectors)
    met, steps = lists.thresholds, []
    lists.thresholds = lambda anchors, n: steps.append(n) or met(anchors, n)
    query = np.array([[300, 200, 100]])
    low, high = (np.full((1, 1), x) for x in hard_negatives.EVERYTHING)
    _, _, ids, _ = lists.best(np.array([-1]), np.array([0]), query, low, high, 5, True)
    assert ids.tolist() == np.lexsort((np.arange(20_000), -(vectors @ query[0])))[:5].tolist()
    assert steps[-1] < 10_000
