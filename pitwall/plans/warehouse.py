"""The processed and presentation layers of one warehouse.

A warehouse is a root folder with one Parquet folder per table and two
catalog databases that name them.  Facts and the marts that hold a row per
result are partitioned by race-id bucket (consecutive races, so a weekly
delivery rewrites one or two partitions, and a race that moves to another
season keeps its partition); races and standings are partitioned by season.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.datasets import DATASETS, race_bucket
from pitwall.operators.writes import TableSpec, read_table, replace_table, stored_schema, table_exists
from pitwall.sources import catalog

PROCESSED = tuple(DATASETS)
PRESENTATION = ("race_results", "driver_standings", "constructor_standings",
                "calculated_race_results")
ALL_TABLES = PROCESSED + PRESENTATION

MART_COLUMNS = {
    "race_results": ("race_id", "race_year", "race_name", "race_date", "circuit_location",
                     "driver_name", "driver_number", "driver_nationality", "team", "grid",
                     "race_time", "fastest_lap", "points", "position", "file_date",
                     "created_date"),
    "driver_standings": ("race_year", "driver_name", "driver_nationality", "total_points",
                         "wins", "rank"),
    "constructor_standings": ("race_year", "team", "total_points", "wins", "rank"),
    "calculated_race_results": ("race_year", "team_name", "driver_id", "driver_name", "race_id",
                                "position", "points", "calculated_points", "created_date",
                                "updated_date"),
}
BY_RACE = ("race_results", "calculated_race_results")


class Warehouse:
    """Table locations and catalog names below one root folder."""

    def __init__(self, spark: SparkSession, root: str, db_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db_prefix = db_prefix
        self.generation = "g0"

    @classmethod
    def fresh(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A warehouse with its own catalog databases, for one run below ``root``."""
        return cls(spark, root, db_prefix=f"w{uuid.uuid4().hex[:8]}_")

    @property
    def processed_db(self) -> str:
        return f"{self.db_prefix}processed"

    @property
    def presentation_db(self) -> str:
        return f"{self.db_prefix}presentation"

    def layer(self, table: str) -> str:
        return "processed" if table in PROCESSED else "presentation"

    def db(self, table: str) -> str:
        return self.processed_db if table in PROCESSED else self.presentation_db

    def qualified(self, table: str) -> str:
        return f"{self.db(table)}.{table}"

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/{self.generation}"

    def spec(self, table: str) -> TableSpec:
        path = f"{self.layer_path(self.layer(table))}/{table}"
        if table in PROCESSED:
            columns, partition = DATASETS[table].out_columns, DATASETS[table].partition
        else:
            columns = MART_COLUMNS[table]
            partition = "race_bucket" if table in BY_RACE else "race_year"
        if partition == "race_bucket":
            return TableSpec(path, columns, partition, lambda df: race_bucket(df["race_id"]))
        return TableSpec(path, columns, partition)

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, self.spec(table))

    def read(self, table: str) -> DataFrame:
        """The stored rows in the table's column order."""
        return read_table(self.spark, self.spec(table))

    def copy_tables(self, other: "Warehouse") -> None:
        """Fills another, empty warehouse with this one's tables, to try a change out on them."""
        run_concurrently([lambda t=t: (replace_table(self.read(t), other.spec(t)), other.register(t))
                          for t in ALL_TABLES if self.exists(t)])

    def create_typed(self, table: str, types: str) -> T.StructType:
        """Creates the catalog table with declared types if missing; returns the types it has.

        Writers cast to them, whatever types their rows have.
        """
        self.create_layers()
        spec = self.spec(table)
        columns = T.StructType.fromDDL(types).fields + ([T.StructField(spec.partition, T.LongType())] if spec.hidden_partition else [])
        catalog.create_typed_table(self.spark, self.qualified(table), T.StructType(columns), spec.path,
                                   spec.partition)
        return self.spark.table(self.qualified(table)).drop(*[spec.partition] * spec.hidden_partition).schema

    def create_layers(self) -> None:
        for layer in ("processed", "presentation"):
            catalog.create_layer(self.spark, f"{self.db_prefix}{layer}", self.layer_path(layer))

    def register(self, table: str) -> None:
        """Registers the table in its layer's database after a write."""
        self.create_layers()
        spec = self.spec(table)
        catalog.register_table(self.spark, self.qualified(table), spec.path,
                               stored_schema(self.spark, spec), spec.partition)

    def reset(self) -> None:
        """Drops both layers' databases and moves to new, empty folders.

        Files written before the reset are not deleted here; the new
        generation simply never reads them.
        """
        self.generation = f"g{uuid.uuid4().hex[:8]}"
        for layer in ("processed", "presentation"):
            catalog.reset_layer(self.spark, f"{self.db_prefix}{layer}", self.layer_path(layer))


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Runs independent table jobs as concurrent Spark jobs and waits for all.

    Each task writes its own table, so they share no state; submitting them
    together lets the scheduler fill the cluster with several small jobs
    instead of running them one after another.  The first failure is
    raised after every task has finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
