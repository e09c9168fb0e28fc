"""Live timing: per-car tallies kept current as lap and pit rows stream in.

Rows can arrive late, repeated, or corrected by a later delivery.  Each car
in a race is one group of ``applyInPandasWithState``; its state holds one
entry per lap (or stop) with the delivery date it came from, so a repeat
changes nothing and a later delivery replaces the entry.  The state is
bounded by the laps (stops) of one car in one race, lives in the stream's
state store and is restored from the checkpoint on restart.  Every
micro-batch emits the cars it touched, and ``foreachBatch`` upserts them
into the output table by (race_id, driver_id).
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from pitwall.datasets import race_bucket
from pitwall.operators.writes import TableSpec, upsert_all
from pitwall.streaming.deliveries import read_landing

RUNNING_ORDER_SCHEMA = ("race_id long, driver_id long, laps_completed int, last_position int, "
                        "elapsed_ms long, laps_received long")
PIT_COUNTS_SCHEMA = "race_id long, driver_id long, stops long, pit_ms long, last_stop_lap int"
_ENTRY_STATE = "items array<int>, dates array<string>, a array<int>, b array<int>"

# The per-group functions below run in executor Python workers; shipping this
# module by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _merge_entries(state, pdfs, item: str, a: str, b: str) -> dict:
    """Entries per item number: (date, a, b), the latest delivery winning."""
    entries = {}
    if state.exists:
        items, dates, av, bv = state.get
        entries = {i: (d, x, y) for i, d, x, y in zip(items, dates, av, bv)}
    for pdf in pdfs:
        for i, d, x, y in zip(pdf[item], pdf["file_date"], pdf[a], pdf[b]):
            i = int(i)
            x = None if pd.isna(x) else int(x)
            y = None if pd.isna(y) else int(y)
            old = entries.get(i)
            if old is None or d > old[0]:
                entries[i] = (d, x, y)
    order = sorted(entries)
    state.update((order, [entries[i][0] for i in order], [entries[i][1] for i in order],
                  [entries[i][2] for i in order]))
    return entries


def _running_order(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    laps = _merge_entries(state, pdfs, "lap", "position", "milliseconds")
    last = max(laps)
    ms = [e[2] for e in laps.values() if e[2] is not None]
    yield pd.DataFrame({"race_id": [key[0]], "driver_id": [key[1]], "laps_completed": [last],
                        "last_position": [laps[last][1]],
                        "elapsed_ms": [sum(ms) if ms else None],
                        "laps_received": [len(laps)]})


def _pit_counts(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    stops = _merge_entries(state, pdfs, "stop", "lap", "milliseconds")
    ms = [e[2] for e in stops.values() if e[2] is not None]
    yield pd.DataFrame({"race_id": [key[0]], "driver_id": [key[1]], "stops": [len(stops)],
                        "pit_ms": [sum(ms) if ms else None],
                        "last_stop_lap": [stops[max(stops)][1]]})


def running_order(laps: DataFrame) -> DataFrame:
    """Per car and race: highest lap, position on it, elapsed time and laps received."""
    rows = laps.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "lap", "position", "milliseconds", "file_date")
    return rows.groupBy("race_id", "driver_id").applyInPandasWithState(
        _running_order, RUNNING_ORDER_SCHEMA, _ENTRY_STATE, "update",
        GroupStateTimeout.NoTimeout)


def pit_stop_counts(pits: DataFrame) -> DataFrame:
    """Per car and race: distinct stops, their total time and the lap of the last stop."""
    rows = pits.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "stop", "lap", "milliseconds", "file_date")
    return rows.groupBy("race_id", "driver_id").applyInPandasWithState(
        _pit_counts, PIT_COUNTS_SCHEMA, _ENTRY_STATE, "update", GroupStateTimeout.NoTimeout)


def tally_spec(path: str, schema: str) -> TableSpec:
    cols = tuple(part.split()[0] for part in schema.split(","))
    return TableSpec(path, cols, "race_bucket", lambda df: race_bucket(df["race_id"]))


def _start_tally(spark: SparkSession, stream: DataFrame, spec: TableSpec, checkpoint: str,
                 available_now: bool) -> StreamingQuery:
    def apply(batch: DataFrame, epoch_id: int) -> None:
        upsert_all(spark, batch, spec, ["race_id", "driver_id"])

    writer = (stream.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_running_order(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        glob: str | None = None, max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Streams lap rows from ``landing`` into the live running-order table at ``output``."""
    stream = running_order(read_landing(spark, landing, "lap_times", glob, max_files))
    return _start_tally(spark, stream, tally_spec(output, RUNNING_ORDER_SCHEMA), checkpoint,
                        available_now)


def start_pit_stop_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          glob: str | None = None, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Streams pit rows from ``landing`` into the live pit-stop tally at ``output``."""
    stream = pit_stop_counts(read_landing(spark, landing, "pit_stops", glob, max_files))
    return _start_tally(spark, stream, tally_spec(output, PIT_COUNTS_SCHEMA), checkpoint,
                        available_now)
