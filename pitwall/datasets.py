"""One declarative spec per dataset.

A spec names the raw delivery schema, the file shape a delivery arrives in,
how raw columns map to processed columns (in their stored order), the key
that upserts match on and how the processed table is partitioned.  The raw
readers, the ingest jobs and the catalog DDL are all driven from here, so
the raw table and the ingest can never disagree on a column's type or name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import columns as C

LINEAGE = ("ingestion_date", "data_source", "file_date")

NAME_STRUCT = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "double": T.DoubleType(), "date": T.DateType(), "name": NAME_STRUCT}


def _schema(spec: str) -> T.StructType:
    """Schema from ``"col type, col type"``; the type ``name`` is the driver-name struct."""
    fields = []
    for part in spec.split(","):
        col, typ = part.split()
        fields.append(T.StructField(col, _TYPES[typ]))
    return T.StructType(fields)


@dataclass(frozen=True)
class Dataset:
    """How one dataset is delivered, typed, keyed and stored."""

    name: str
    kind: str                      # "dimension" (snapshot, replaced) or "fact" (upserted)
    raw_ddl: str                   # delivery columns as the ingest reads them, without file_date
    file_name: str                 # file or folder inside raw/<file_date>/
    file_format: str               # "csv" or "json"
    file_options: dict = field(default_factory=dict)
    keys: tuple = ()
    out_columns: tuple = ()        # processed column names, stored order
    partition: str | None = None   # partition column of the processed table

    @property
    def raw_schema(self) -> T.StructType:
        return _schema(self.raw_ddl)

    @property
    def raw_table_schema(self) -> T.StructType:
        """Raw schema plus the delivery date, as the raw tables hold it."""
        return T.StructType(self.raw_schema.fields + [T.StructField("file_date", T.StringType())])


# Races are stored in partitions of consecutive race ids: the first 32 hold 200
# ids each, and each further doubling of the ids is split into 16 partitions.
# Race ids grow with time, so a weekly delivery touches one or two partitions,
# and a table of millions of races still has fewer than two hundred.
RACE_BUCKET_WIDTH = 200
BUCKETS_PER_DOUBLING = 16

# One task writes at most this many consecutive race ids of a partition.
RACES_PER_TASK = 1024


def race_bucket(race_id: Column) -> Column:
    """Partition value of a fact row: its race id's bucket."""
    block = F.floor(race_id / F.lit(RACE_BUCKET_WIDTH)).cast("bigint")
    # Half a block more keeps the logarithm clear of whole numbers, where it could round down.
    power = F.floor(F.log2(F.greatest(block / F.lit(BUCKETS_PER_DOUBLING), F.lit(1.0)) + F.lit(0.5 / BUCKETS_PER_DOUBLING)))
    doublings = power.cast("int")
    return F.call_function("shiftright", block, doublings) + doublings * F.lit(BUCKETS_PER_DOUBLING)


def first_race(bucket: int) -> int:
    """The smallest race id of a bucket."""
    doublings = max(bucket // BUCKETS_PER_DOUBLING - 1, 0)
    return RACE_BUCKET_WIDTH * ((bucket - doublings * BUCKETS_PER_DOUBLING) << doublings)


def race_slice(race_id: Column) -> Column:
    """Splits a wide bucket into runs of races that separate tasks sort and write."""
    return F.floor(race_id / F.lit(RACES_PER_TASK)).cast("bigint")


CIRCUITS = Dataset(
    name="circuits", kind="dimension",
    raw_ddl=("circuitId bigint, circuitRef string, name string, location string, country string, "
             "lat double, lng double, alt int, url string"),
    file_name="circuits.csv", file_format="csv", file_options={"header": "true"},
    keys=("circuit_id",),
    out_columns=("circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                 "longitude", "altitude", "data_source", "file_date", "ingestion_date"),
)

RACES = Dataset(
    name="races", kind="dimension",
    raw_ddl=("raceId bigint, year int, round int, circuitId bigint, name string, date date, "
             "time string, url string"),
    file_name="races.csv", file_format="csv", file_options={"header": "true"},
    keys=("race_id",),
    out_columns=("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp")
    + LINEAGE,
    partition="race_year",
)

CONSTRUCTORS = Dataset(
    name="constructors", kind="dimension",
    raw_ddl="constructorId bigint, constructorRef string, name string, nationality string, url string",
    file_name="constructors.json", file_format="json",
    keys=("constructor_id",),
    out_columns=("constructor_id", "constructor_ref", "name", "nationality") + LINEAGE,
)

DRIVERS = Dataset(
    name="drivers", kind="dimension",
    raw_ddl=("driverId bigint, driverRef string, number int, code string, "
             "name name, dob date, nationality string, url string"),
    file_name="drivers.json", file_format="json",
    keys=("driver_id",),
    out_columns=("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality")
    + LINEAGE,
)

RESULTS = Dataset(
    name="results", kind="fact",
    raw_ddl=("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
             "grid int, position int, positionText string, positionOrder int, points double, "
             "laps int, time string, milliseconds int, fastestLap int, rank int, "
             "fastestLapTime string, fastestLapSpeed string, statusId int"),
    file_name="results.json", file_format="json",
    keys=("result_id", "race_id"),
    out_columns=("result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                 "position", "position_text", "position_order", "points", "laps", "time",
                 "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed")
    + LINEAGE,
    partition="race_bucket",
)

PIT_STOPS = Dataset(
    name="pit_stops", kind="fact",
    raw_ddl=("raceId bigint, driverId bigint, stop int, lap int, time string, duration string, "
             "milliseconds int"),
    file_name="pit_stops.json", file_format="json", file_options={"multiLine": "true"},
    keys=("race_id", "driver_id", "stop"),
    out_columns=("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds")
    + LINEAGE,
    partition="race_bucket",
)

LAP_TIMES = Dataset(
    name="lap_times", kind="fact",
    raw_ddl="raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int",
    file_name="lap_times", file_format="csv",
    keys=("race_id", "driver_id", "lap"),
    out_columns=("race_id", "driver_id", "lap", "position", "time", "milliseconds") + LINEAGE,
    partition="race_bucket",
)

QUALIFYING = Dataset(
    name="qualifying", kind="fact",
    raw_ddl=("qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
             "position int, q1 string, q2 string, q3 string"),
    file_name="qualifying", file_format="json", file_options={"multiLine": "true"},
    keys=("qualify_id", "race_id"),
    out_columns=("qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
                 "q1", "q2", "q3") + LINEAGE,
    partition="race_bucket",
)

DATASETS = {d.name: d for d in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS,
                                 LAP_TIMES, QUALIFYING)}
DIMENSIONS = tuple(n for n, d in DATASETS.items() if d.kind == "dimension")
FACTS = tuple(n for n, d in DATASETS.items() if d.kind == "fact")


def shape(name: str, raw, data_source: Column, ingestion_date: Column):
    """Raw delivery rows -> processed rows of one dataset, in stored column order.

    Renames to snake_case, drops ``url``/``statusId``, derives the race start
    timestamp and the driver's full name, and adds the lineage columns.
    """
    r = raw
    lineage = {"ingestion_date": ingestion_date, "data_source": data_source,
               "file_date": F.col("file_date")}
    if name == "circuits":
        cols = {"circuit_id": r.circuitId, "circuit_ref": r.circuitRef, "name": r["name"],
                "location": r.location, "country": r.country, "latitude": r.lat,
                "longitude": r.lng, "altitude": r.alt}
    elif name == "races":
        cols = {"race_id": r.raceId, "race_year": r.year, "round": r["round"],
                "circuit_id": r.circuitId, "name": r["name"],
                "race_timestamp": C.combine_date_time(r.date, r.time)}
    elif name == "constructors":
        cols = {"constructor_id": r.constructorId, "constructor_ref": r.constructorRef,
                "name": r["name"], "nationality": r.nationality}
    elif name == "drivers":
        cols = {"driver_id": r.driverId, "driver_ref": r.driverRef, "number": r.number,
                "code": r.code,
                "name": C.full_name(r["name"].getField("forename"), r["name"].getField("surname")),
                "dob": r.dob, "nationality": r.nationality}
    elif name == "results":
        cols = {"result_id": r.resultId, "race_id": r.raceId, "driver_id": r.driverId,
                "constructor_id": r.constructorId, "number": r.number, "grid": r.grid,
                "position": r.position, "position_text": r.positionText,
                "position_order": r.positionOrder, "points": r.points.cast("float"),
                "laps": r.laps, "time": r.time, "milliseconds": r.milliseconds,
                "fastest_lap": r.fastestLap, "rank": r["rank"],
                "fastest_lap_time": r.fastestLapTime, "fastest_lap_speed": r.fastestLapSpeed}
    elif name == "pit_stops":
        cols = {"race_id": r.raceId, "driver_id": r.driverId, "stop": r.stop, "lap": r.lap,
                "time": r.time, "duration": r.duration, "milliseconds": r.milliseconds}
    elif name == "lap_times":
        cols = {"race_id": r.raceId, "driver_id": r.driverId, "lap": r.lap,
                "position": r.position, "time": r.time, "milliseconds": r.milliseconds}
    elif name == "qualifying":
        cols = {"qualify_id": r.qualifyId, "race_id": r.raceId, "driver_id": r.driverId,
                "constructor_id": r.constructorId, "number": r.number, "position": r.position,
                "q1": r.q1, "q2": r.q2, "q3": r.q3}
    else:
        raise KeyError(name)
    cols.update(lineage)
    spec = DATASETS[name]
    return raw.select(*[cols[c].alias(c) for c in spec.out_columns])
