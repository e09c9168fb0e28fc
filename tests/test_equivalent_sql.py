"""Every job with a plain-SQL statement returns the same rows as that statement."""

import os

import pytest

from pitwall.plans import equivalent_sql, jobs

from conftest import assert_same_rows, duck, raw_dir

# Jobs that replay every delivery through stored tables; the rest read the
# processed state directly and are cheap.
REPLAYING = {"driver_standings", "constructor_standings", "scored_change_set_size",
             "ranked_drivers", "ranked_teams", "load_all_deliveries", "ingest_batch",
             "process_delivery", "rebuild_from_scratch", "stream_driver_standings",
             "stream_constructor_standings", "live_running_order", "live_pit_stop_counts"}
DIRECT = sorted(set(equivalent_sql.BY_QUERY) - REPLAYING)


@pytest.mark.parametrize("name", DIRECT)
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_direct_jobs_match_sql(spark, data_root, name, data):
    raw = raw_dir(data_root, data)
    if not os.path.isdir(raw):
        pytest.skip(f"no {data} tables")
    assert_same_rows(getattr(jobs, name)(spark, raw), duck(raw), equivalent_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(REPLAYING))
def test_replaying_jobs_match_sql(spark, data_root, name):
    raw = raw_dir(data_root, "sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, raw), duck(raw), equivalent_sql.BY_QUERY[name])


@pytest.mark.parametrize("block", [1, 2, 5])
def test_standings_progression_for_any_block_width(spark, data_root, block):
    from pitwall.plans import analytics, current
    from pitwall.sources.raw import read_raw

    raw = raw_dir(data_root, "sf0.01")
    got = analytics.standings_progression(
        current.results(read_raw(spark, raw, "results")),
        current.dimension("races", read_raw(spark, raw, "races")), rounds_per_block=block)
    assert_same_rows(got, duck(raw), equivalent_sql.STANDINGS_PROGRESSION)
