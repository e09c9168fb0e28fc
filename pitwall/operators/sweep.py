"""Ranking a championship as it develops, one block of rounds at a time.

Each group holds one season's block of rounds: the standing every earlier
driver carries into the block (``kind`` 0) and the drivers' standings after
each round of the block that they raced (``kind`` 1).  The group keeps all
current standings in one sorted list, applies each round's updates and
ranks every driver who raced that round against everyone active so far.
Work per group is ``O(n log n)`` plus list moves; no pair of drivers is
ever materialised.
"""

from __future__ import annotations

import bisect
import math
import sys

import pandas as pd
from pyspark import cloudpickle

SWEEP_SCHEMA = ("race_year int, driver_id long, round int, cum_points double, "
                "cum_wins long, rank_after int")

# The group function runs in executor Python workers; shipping this module
# by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _standing(points, wins) -> tuple:
    """Sort key of a standing: more points first (unknown points last), then more wins."""
    known = points is not None and not (isinstance(points, float) and math.isnan(points))
    return (1, float(points), int(wins)) if known else (0, 0.0, int(wins))


def rank_rounds(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ranks of the drivers who raced each round of one block, by standing after the round."""
    kind = pdf["kind"].tolist()
    drivers = pdf["driver_id"].tolist()
    rounds = pdf["round"].tolist()
    points = pdf["cum_points"].tolist()
    wins = pdf["cum_wins"].tolist()
    current = {}
    ordered = []
    raced = []
    for i, k in enumerate(kind):
        if k == 0:
            key = _standing(points[i], wins[i])
            current[drivers[i]] = key
            ordered.append(key)
        else:
            raced.append(i)
    ordered.sort()
    raced.sort(key=lambda i: (rounds[i], drivers[i]))
    year = int(pdf["race_year"].iloc[0]) if len(pdf) else None
    out_driver, out_round, out_points, out_wins, out_rank = [], [], [], [], []
    start = 0
    while start < len(raced):
        end = start
        while end < len(raced) and rounds[raced[end]] == rounds[raced[start]]:
            end += 1
        block = raced[start:end]
        for i in block:
            old = current.get(drivers[i])
            if old is not None:
                del ordered[bisect.bisect_left(ordered, old)]
            key = _standing(points[i], wins[i])
            current[drivers[i]] = key
            bisect.insort(ordered, key)
        size = len(ordered)
        for i in block:
            key = current[drivers[i]]
            out_driver.append(drivers[i])
            out_round.append(rounds[i])
            out_points.append(key[1] if key[0] else None)
            out_wins.append(key[2])
            out_rank.append(size - bisect.bisect_right(ordered, key) + 1)
        start = end
    return pd.DataFrame({"race_year": [year] * len(out_driver), "driver_id": out_driver,
                         "round": out_round, "cum_points": out_points, "cum_wins": out_wins,
                         "rank_after": out_rank})
