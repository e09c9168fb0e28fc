"""Approximate queries against brute-force answers computed here."""

import math

from pyspark.sql import functions as F

from pitwall.plans import current, jobs
from pitwall.sources.raw import read_raw

from conftest import raw_dir


def _laps(spark, raw):
    return current.lap_times(read_raw(spark, raw, "lap_times"))


def test_quantiles_are_values_within_one_percent_of_the_target_rank(spark, data_root):
    raw = raw_dir(data_root, "sf0.01")
    got = {r.race_id: r for r in jobs.approx_lap_time_quantiles(spark, raw).collect()}
    per_race = {}
    for r in _laps(spark, raw).where(F.col("milliseconds").isNotNull()) \
            .select("race_id", "milliseconds").collect():
        per_race.setdefault(r.race_id, []).append(r.milliseconds)
    assert set(got) == set(per_race)
    for race, values in per_race.items():
        values.sort()
        n = len(values)
        assert got[race].laps == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[race].p50_ms), (0.9, got[race].p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_season_participation_within_two_percent(spark, data_root):
    raw = raw_dir(data_root, "sf0.01")
    got = {r.race_year: r for r in jobs.approx_season_participation(spark, raw).collect()}
    res = current.results(read_raw(spark, raw, "results"))
    races = current.dimension("races", read_raw(spark, raw, "races"))
    exact = (res.join(races.select("race_id", "race_year"), "race_id")
             .groupBy("race_year").agg(F.countDistinct("driver_id").alias("d"),
                                       F.countDistinct("constructor_id").alias("t"),
                                       F.count(F.lit(1)).alias("n")).collect())
    assert len(exact) == len(got)
    for e in exact:
        g = got[e.race_year]
        assert g.entries == e.n
        assert math.floor(e.d * 0.98) <= g.drivers <= math.ceil(e.d * 1.02)
        assert math.floor(e.t * 0.98) <= g.teams <= math.ceil(e.t * 1.02)


def test_heavy_hitters_cover_every_large_driver_and_no_small_one(spark, data_root):
    raw = raw_dir(data_root, "sf0.01")
    got = {r.driver_id: r for r in jobs.heavy_hitter_drivers_by_laps(spark, raw).collect()}
    counts = {r.driver_id: r["count"] for r in
              _laps(spark, raw).groupBy("driver_id").count().collect()}
    n = sum(counts.values())
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    for d, r in got.items():
        assert abs(r.est_rows - counts[d]) <= 0.001 * n
        assert abs(r.share - r.est_rows / n) < 1e-12
