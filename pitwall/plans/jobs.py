"""Runnable jobs: one function per job, each taking ``(spark, raw_dir)``.

``raw_dir`` is the folder with the raw delivery tables.  Jobs that keep
tables (loads, marts, replays) write below a fresh run folder inside the
session's shared checkpoint folder and return the resulting table.  Reports
and checks read the processed state directly (see
:mod:`pitwall.plans.current`), so they never replay history.
"""

from __future__ import annotations

import threading
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import FACTS
from pitwall.operators import relational
from pitwall.operators.writes import read_table
from pitwall.plans import (analytics, audits, crossed_effects, current, forecasts, ingest, load_checks, marts,
                           pipeline, preview, raw_layer, reports, restatement, rollback, stints)
from pitwall.plans.warehouse import Warehouse
from pitwall.session import apply_settings, new_run_folder
from pitwall.sources.raw import delivery_dates, latest_snapshot, raw_path, raw_tables, read_delivery, read_raw
from pitwall.streaming import deliveries, live

SOURCE = current.DEFAULT_SOURCE

_replayed: dict = {}
_replay_lock = threading.Lock()


def _fresh(spark: SparkSession, label: str) -> Warehouse:
    apply_settings(spark)
    wh = Warehouse.fresh(spark, new_run_folder(spark, label))
    wh.create_layers()
    return wh


def replayed_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """A warehouse with every delivery processed in date order.

    It is kept for the session; later calls process only deliveries that arrived since.  If one of
    these is older than one processed before, all are processed anew, so that the latest still wins.
    """
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"))
    with _replay_lock:
        if key not in _replayed:
            _replayed[key] = _fresh(spark, "replay"), set()
        dates = delivery_dates(spark, raw_dir)
        if any(d < max(_replayed[key][1], default="") for d in set(dates) - _replayed[key][1]):
            _replayed[key] = _fresh(spark, "replay"), set()
        wh, done = _replayed[key]
        for date in dates:
            if date not in done:
                pipeline.process_delivery(spark, wh, raw_dir, date, SOURCE)
                done.add(date)
    return wh


def copied_warehouse(spark: SparkSession, raw_dir: str, label: str) -> Warehouse:
    """A copy of the replayed warehouse, for jobs that change its tables."""
    wh, copy = replayed_warehouse(spark, raw_dir), _fresh(spark, label)
    wh.copy_tables(copy)
    load_checks.copy_history(spark, wh, copy)
    return copy


def _state(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    apply_settings(spark)
    return current.processed(name, read_raw(spark, raw_dir, name), SOURCE)


def _raw(spark: SparkSession, raw_dir: str) -> dict:
    apply_settings(spark)
    return raw_tables(spark, raw_dir)


# Loads ----------------------------------------------------------------------

def _load_dimension(spark, raw_dir, name):
    wh = _fresh(spark, f"ingest-{name}")
    latest = delivery_dates(spark, raw_dir, [name])[-1]
    ingest.ingest_dataset(spark, wh, name, read_delivery(spark, raw_dir, name, latest), SOURCE)
    return wh.read(name)


def _load_fact(spark, raw_dir, name):
    wh = _fresh(spark, f"ingest-{name}")
    for d in delivery_dates(spark, raw_dir, [name]):
        ingest.ingest_dataset(spark, wh, name, read_delivery(spark, raw_dir, name, d), SOURCE)
    return wh.read(name)


def ingest_circuits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed circuits after loading the latest delivery's snapshot."""
    return _load_dimension(spark, raw_dir, "circuits")


def ingest_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed races (with start timestamps) after loading the latest calendar."""
    return _load_dimension(spark, raw_dir, "races")


def ingest_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed constructors after loading the latest snapshot."""
    return _load_dimension(spark, raw_dir, "constructors")


def ingest_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed drivers (full names) after loading the latest snapshot."""
    return _load_dimension(spark, raw_dir, "drivers")


def ingest_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed results after upserting every delivery in date order, checks logged per load."""
    wh = _fresh(spark, "ingest-results")
    for d in delivery_dates(spark, raw_dir, ["results"]):
        ingest.ingest_results(spark, wh, raw_dir, d, SOURCE)
    return wh.read("results")


def ingest_pit_stops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed pit stops after upserting every delivery in date order."""
    return _load_fact(spark, raw_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed lap times after upserting every delivery in date order."""
    return _load_fact(spark, raw_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed qualifying after upserting every delivery in date order."""
    return _load_fact(spark, raw_dir, "qualifying")


def ingest_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows delivered and stored per table for the latest delivery, earlier ones loaded first."""
    wh = _fresh(spark, "ingest-batch")
    dates = delivery_dates(spark, raw_dir)
    for d in dates[:-1]:
        ingest.ingest_batch(spark, wh, raw_dir, d, SOURCE)
    return ingest.ingest_batch(spark, wh, raw_dir, dates[-1], SOURCE)


def load_all_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored rows per table and delivery after loading every delivery from empty."""
    return ingest.load_all_deliveries(spark, _fresh(spark, "load-all"), raw_dir, SOURCE)


def reload_result_partitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results loaded by replacing each delivery's race partitions, every delivery in order."""
    wh = _fresh(spark, "reload-results")
    out = None
    for d in delivery_dates(spark, raw_dir, ["results"]):
        out = ingest.reload_result_partitions(spark, wh, raw_dir, d, SOURCE)
    return out


def replay_old_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results after every delivery, then the first weekly delivery loaded again (a backfill)."""
    wh = _fresh(spark, "backfill")
    dates = delivery_dates(spark, raw_dir, ["results"])
    for d in dates:
        ingest.ingest_dataset(spark, wh, "results", read_delivery(spark, raw_dir, "results", d),
                              SOURCE)
    again = dates[1] if len(dates) > 1 else dates[0]
    return pipeline.replay_old_delivery(spark, wh, raw_dir, again, SOURCE)


# Weekly run and marts -----------------------------------------------------------

def process_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Table row counts after the weekly run of the latest delivery, earlier ones processed first."""
    wh = _fresh(spark, "weekly")
    dates = delivery_dates(spark, raw_dir)
    pipeline.replay(spark, wh, raw_dir, SOURCE, dates=dates[:-1])
    return pipeline.process_delivery(spark, wh, raw_dir, dates[-1], SOURCE)


def rebuild_from_scratch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Table row counts after dropping both layers and replaying every delivery."""
    return pipeline.rebuild_from_scratch(spark, _fresh(spark, "rebuild"), raw_dir, SOURCE)


def race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The race_results mart after every delivery's weekly run."""
    return replayed_warehouse(spark, raw_dir).read("race_results")


def driver_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver standings after every delivery's weekly run."""
    return replayed_warehouse(spark, raw_dir).read("driver_standings")


def constructor_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team standings after every delivery's weekly run."""
    return replayed_warehouse(spark, raw_dir).read("constructor_standings")


def calculated_race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The scored table after every delivery's weekly run."""
    return replayed_warehouse(spark, raw_dir).read("calculated_race_results")


def scored_change_set_size(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per delivery, the scoring change set's size and the scored table's size after the merge."""
    return pipeline.scored_merge_log(spark, replayed_warehouse(spark, raw_dir))


def run_with_figures(spark: SparkSession, raw) -> DataFrame:
    """Rows and filled values of every table after each delivery's weekly run, from empty tables."""
    return pipeline.run_with_figures(spark, _fresh(spark, "weekly-figures"), raw, SOURCE)


def profile_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Registers raw tables over the delivery files below ``root`` and profiles every column."""
    apply_settings(spark)
    db = f"raw_{uuid.uuid4().hex[:8]}"
    raw_layer.register_raw_layer(spark, db, root)
    return raw_layer.profile_raw_layer(spark, db)


def load_check_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """After each delivery's run: rows per race or season, and drivers with several results of a race."""
    return load_checks.load_check_history(spark, replayed_warehouse(spark, raw_dir))


def roll_back_delivery(spark: SparkSession, raw_dir: str, file_date: str | None = None) -> DataFrame:
    """Rows and points by table and delivery after one delivery, by default the last but one, is withdrawn."""
    wh = copied_warehouse(spark, raw_dir, "rollback")
    rollback.withdraw_delivery(spark, wh, raw_dir, file_date or delivery_dates(spark, raw_dir)[-2], SOURCE)
    return rollback.held_by_delivery(wh)


def standings_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver standings that change when race results follow the current results and snapshots."""
    return restatement.restate(spark, copied_warehouse(spark, raw_dir, "restatement"))


def affected_seasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seasons the latest delivery touched, which its standings refresh recomputes."""
    raw = _raw(spark, raw_dir)
    latest = raw["results"].agg(F.max("file_date")).scalar()
    rows = current.race_results_by_delivery(raw, SOURCE)
    return relational.affected_seasons(rows, latest)


# Reports on the scored table ---------------------------------------------------

def _scored(spark, raw_dir):
    return current.scored_state(_raw(spark, raw_dir), SOURCE)


def dominant_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All-time drivers with at least 50 scored finishes, best mean score first."""
    return reports.dominant_drivers(_scored(spark, raw_dir))


def dominant_drivers_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dominant-driver table over seasons 2011 to 2020."""
    return reports.dominant_drivers_period(_scored(spark, raw_dir))


def dominant_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All-time teams with at least 100 scored finishes."""
    return reports.dominant_teams(_scored(spark, raw_dir))


def ranked_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dominant drivers ranked by mean score, published as the view v_dominant_drivers."""
    wh = replayed_warehouse(spark, raw_dir)
    view = f"{wh.presentation_db}.v_dominant_drivers"
    return reports.publish_ranked_drivers(spark, wh.qualified("calculated_race_results"), view)


def ranked_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dominant teams ranked by mean score, published as the view v_dominant_teams."""
    wh = replayed_warehouse(spark, raw_dir)
    view = f"{wh.presentation_db}.v_dominant_teams"
    return reports.publish_ranked_teams(spark, wh.qualified("calculated_race_results"), view)


def top_driver_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Season-by-season figures of the all-time top ten drivers."""
    return reports.top_driver_trend(_scored(spark, raw_dir))


def top_team_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Season-by-season figures of the all-time top five teams."""
    return reports.top_team_trend(_scored(spark, raw_dir))


def standings_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver standings after every delivery, computed in one pass without stored tables."""
    return marts.driver_standings_rows(current.race_results_state(_raw(spark, raw_dir), SOURCE))


def season_champions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank-1 drivers and teams of each season."""
    rr = current.race_results_state(_raw(spark, raw_dir), SOURCE)
    return audits.season_champions(marts.driver_standings_rows(rr),
                                   marts.constructor_standings_rows(rr))


# Analytics ---------------------------------------------------------------------

def race_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Winner, pole sitter, fastest lap, starters and classified finishers of every race."""
    return analytics.race_summary(_state(spark, raw_dir, "results"),
                                  _state(spark, raw_dir, "races"),
                                  _state(spark, raw_dir, "lap_times"))


def lap_position_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Places gained and lost from lap to lap, per car and race."""
    return analytics.lap_position_changes(_state(spark, raw_dir, "lap_times"))


def driver_career_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Career starts, wins, podiums, poles, points and active seasons per driver."""
    return analytics.driver_career_summary(_state(spark, raw_dir, "results"),
                                           _state(spark, raw_dir, "races"),
                                           _state(spark, raw_dir, "drivers"))


def constructor_season_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Entries, drivers, wins, podiums and points per team and season."""
    return analytics.constructor_season_summary(_state(spark, raw_dir, "results"),
                                                _state(spark, raw_dir, "races"),
                                                _state(spark, raw_dir, "constructors"))


def fastest_lap_per_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every lap equal to its race's fastest recorded lap."""
    return analytics.fastest_lap_per_race(_state(spark, raw_dir, "lap_times"))


def lap_time_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lap count, best, mean, spread and clean mean lap time per car and race."""
    return analytics.lap_time_stats(_state(spark, raw_dir, "lap_times"))


def pit_stop_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stops, total and fastest stationary time and the laps stopped on, per car and race."""
    return analytics.pit_stop_summary(_state(spark, raw_dir, "pit_stops"))


def grid_to_finish_gain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    return analytics.grid_to_finish_gain(_state(spark, raw_dir, "results"),
                                         _state(spark, raw_dir, "races"))


def standings_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative points, wins and championship rank after each of a driver's rounds."""
    return analytics.standings_progression(_state(spark, raw_dir, "results"),
                                           _state(spark, raw_dir, "races"))


def teammate_head_to_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Races each of two teammates finished ahead, per team, season and pair."""
    return analytics.teammate_head_to_head(_state(spark, raw_dir, "results"),
                                           _state(spark, raw_dir, "races"))


def circuit_lap_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The all-time fastest lap of every circuit."""
    return analytics.circuit_lap_records(_state(spark, raw_dir, "lap_times"),
                                         _state(spark, raw_dir, "races"),
                                         _state(spark, raw_dir, "circuits"))


def gap_to_leader(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Elapsed time, gap to the leader and running rank of every car on every lap."""
    return analytics.gap_to_leader(_state(spark, raw_dir, "lap_times"))


def qualifying_best_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Session times in milliseconds and the best of them per qualifying entry."""
    return analytics.qualifying_best_times(_state(spark, raw_dir, "qualifying"))


def approx_lap_time_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time per race."""
    return analytics.approx_lap_time_quantiles(_state(spark, raw_dir, "lap_times"))


def approx_season_participation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct drivers and teams, and exact entries, per season."""
    return analytics.approx_season_participation(_state(spark, raw_dir, "results"),
                                                 _state(spark, raw_dir, "races"))


def heavy_hitter_drivers_by_laps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers holding at least 1% of all lap rows, with their counts."""
    return analytics.heavy_hitter_drivers_by_laps(_state(spark, raw_dir, "lap_times"))


# Checks --------------------------------------------------------------------------

def validate_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered result rows that break a consistency rule, written to a quarantine table.

    The other rows are written unchanged to a table beside it.
    """
    quarantine, passed = audits.validate_results(_raw(spark, raw_dir)["results"])
    folder = new_run_folder(spark, "validated-results")
    passed.write.parquet(f"{folder}/passed")
    quarantine.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def orphan_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored results the denormalised mart drops, with the dimension each lacks."""
    return audits.orphan_results(*[_state(spark, raw_dir, n) for n in
                                   ("results", "races", "circuits", "drivers", "constructors")])


def validate_lap_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lap rows with impossible values or conflicting repeats, counted per rule."""
    return audits.validate_lap_times(_raw(spark, raw_dir)["lap_times"])


def unparsable_race_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar rows whose start time cannot be read."""
    return audits.unparsable_race_times(_raw(spark, raw_dir)["races"])


def namesake_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full names shared by several drivers, with the races and seasons they shared."""
    return audits.namesake_collisions(_state(spark, raw_dir, "drivers"),
                                      _state(spark, raw_dir, "results"),
                                      _state(spark, raw_dir, "races"))


def result_corrections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results re-sent by later deliveries: first and latest values and whether they changed."""
    return audits.result_corrections(_raw(spark, raw_dir)["results"])


def late_fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lap, pit and qualifying rows delivered after their race's first results."""
    raw = _raw(spark, raw_dir)
    return audits.late_fact_rows(raw["results"], {n: raw[n] for n in
                                                  ("lap_times", "pit_stops", "qualifying")})


def driver_snapshot_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver attributes that changed between consecutive deliveries."""
    return audits.driver_snapshot_changes(_raw(spark, raw_dir)["drivers"])


def reconcile_race_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cars on which results, laps, pit stops and qualifying contradict each other."""
    return audits.reconcile_race_tables(*[_state(spark, raw_dir, n) for n in
                                          ("results", "lap_times", "pit_stops", "qualifying")])


def preview_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each delivery inserts, changes, repeats and removes, seen before it is loaded.

    The tables before a delivery are computed from the earlier ones, so that none has to be loaded.
    """
    dates, parts = delivery_dates(spark, raw_dir), []
    for i, date in enumerate(dates):
        for name, raw in _raw(spark, raw_dir).items():
            delivery, earlier = read_delivery(spark, raw_dir, name, date), raw.where(F.col("file_date").isin(dates[:i]))
            if name in FACTS:
                earlier = preview.of_sent_races(earlier, "raceId", delivery)
            before = current.processed(name, earlier) if i else None
            delivered = ingest.shape_delivery(name, delivery, SOURCE)
            parts.append(preview.preview_table(name, before, delivered, date))
    return reduce(DataFrame.unionByName, parts)


def partition_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored results per race, highest race first."""
    return audits.partition_row_counts(_state(spark, raw_dir, "results"))


def duplicate_result_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(race, driver) pairs held by more than one stored result."""
    return audits.duplicate_result_keys(_state(spark, raw_dir, "results"))


# Streams -------------------------------------------------------------------------

def _run_stream(start) -> None:
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fact_stream(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    wh = _fresh(spark, f"stream-{name}")
    _run_stream(lambda: deliveries.start_fact_stream(
        spark, wh, name, raw_path(raw_dir, name), f"{wh.root}/checkpoints/{name}", SOURCE))
    return wh.read(name)


def _results_stream(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    wh = _fresh(spark, f"stream-{table}")
    _run_stream(lambda: deliveries.start_results_stream(
        spark, wh, raw_dir, raw_path(raw_dir, "results"), f"{wh.root}/checkpoints/{table}", SOURCE,
        outputs=(table,)))
    return wh.read(table)


def stream_ingest_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed results kept current by a stream over landing results deliveries."""
    return _fact_stream(spark, raw_dir, "results")


def stream_ingest_lap_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed lap times kept current by a stream, late laps included."""
    return _fact_stream(spark, raw_dir, "lap_times")


def stream_ingest_pit_stops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed pit stops kept current by a stream."""
    return _fact_stream(spark, raw_dir, "pit_stops")


def stream_ingest_qualifying(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Processed qualifying kept current by a stream."""
    return _fact_stream(spark, raw_dir, "qualifying")


def stream_race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The race_results mart kept current from the results stream."""
    return _results_stream(spark, raw_dir, "race_results")


def stream_driver_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver standings recomputed for the seasons each micro-batch touched."""
    wh = _fresh(spark, "stream-driver-standings")
    _run_stream(lambda: deliveries.start_results_stream(
        spark, wh, raw_dir, raw_path(raw_dir, "results"), f"{wh.root}/checkpoints/standings", SOURCE,
        outputs=("race_results", "driver_standings")))
    return wh.read("driver_standings")


def stream_constructor_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team standings recomputed for the seasons each micro-batch touched."""
    wh = _fresh(spark, "stream-constructor-standings")
    _run_stream(lambda: deliveries.start_results_stream(
        spark, wh, raw_dir, raw_path(raw_dir, "results"), f"{wh.root}/checkpoints/standings", SOURCE,
        outputs=("race_results", "constructor_standings")))
    return wh.read("constructor_standings")


def stream_calculated_race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The scored table kept current from the results stream, merged column by column."""
    return _results_stream(spark, raw_dir, "calculated_race_results")


def live_running_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Laps completed, elapsed time and latest position per car, from the lap stream."""
    out = new_run_folder(spark, "live-running-order")
    _run_stream(lambda: live.start_running_order(spark, raw_path(raw_dir, "lap_times"), f"{out}/table",
                                                 f"{out}/checkpoint"))
    return read_table(spark, live.tally_spec(f"{out}/table", live.RUNNING_ORDER_SCHEMA))


def live_pit_stop_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct stops, pit time and last stop lap per car, from the pit stream."""
    out = new_run_folder(spark, "live-pit-counts")
    _run_stream(lambda: live.start_pit_stop_counts(spark, raw_path(raw_dir, "pit_stops"), f"{out}/table",
                                                   f"{out}/checkpoint"))
    return read_table(spark, live.tally_spec(f"{out}/table", live.PIT_COUNTS_SCHEMA))


# Models --------------------------------------------------------------------------

def podium_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Podium chance of every 2021 result, learned from earlier seasons."""
    from pitwall.plans import models
    return models.podium_model(_state(spark, raw_dir, "results"), _state(spark, raw_dir, "races"),
                               _state(spark, raw_dir, "qualifying"))


def finishing_position_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted finishing order of every 2021 result, learned from earlier seasons."""
    from pitwall.plans import models
    return models.finishing_position_model(_state(spark, raw_dir, "results"),
                                           _state(spark, raw_dir, "races"),
                                           _state(spark, raw_dir, "qualifying"))


def champions_under_other_scales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Champions of every season under every other season's points scale."""
    return analytics.champions_under_other_scales(_state(spark, raw_dir, "results"), _state(spark, raw_dir, "races"))


def season_points_scale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Points per classified position in each season, as awarded in the stored results."""
    return analytics.season_points_scale(_state(spark, raw_dir, "results"),
                                         _state(spark, raw_dir, "races"))


def pit_stop_extremes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stops, red-flag stops and the fastest service stop per team and season."""
    return analytics.pit_stop_extremes(_state(spark, raw_dir, "pit_stops"),
                                       _state(spark, raw_dir, "results"),
                                       _state(spark, raw_dir, "races"))


# Strategy and forecasts -------------------------------------------------------------

def stint_pace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pace of every car between its pit stops, and how it fades lap by lap."""
    return stints.stint_pace(_state(spark, raw_dir, "lap_times"), _state(spark, raw_dir, "pit_stops"))


def driver_strength_beyond_car(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The finishing order each driver would reach in an average car."""
    return crossed_effects.driver_strength(_state(spark, raw_dir, "results"), _state(spark, raw_dir, "races"))


def _calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Season and date of every race in the latest delivery; processed races keep start times only."""
    return latest_snapshot(_raw(spark, raw_dir)["races"]).select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("race_date"))


def mid_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every driver's first half of every season, and the points scored after it."""
    return forecasts.mid_season(_state(spark, raw_dir, "results"), _calendar(spark, raw_dir))


def season_points_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Final points and championship rank of each driver as expected at half of the season."""
    return forecasts.season_points_forecast(_state(spark, raw_dir, "results"), _calendar(spark, raw_dir))
