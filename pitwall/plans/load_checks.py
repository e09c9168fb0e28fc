"""A stored history of what the tables held after every delivery's run.

Each run keeps, as its own partition of the history, the rows per race or season of every
incrementally loaded table, and how many drivers hold several results of one race.  Only parts that
the delivery can have touched are counted again; the others are taken over from the run before.

The history also tells which deliveries the tables hold: withdrawing one removes its entry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import race_bucket
from pitwall.functions.columns import run_time
from pitwall.operators.writes import TableSpec, overwrite_partitions, read_table, replace_table, table_exists
from pitwall.plans.warehouse import ALL_TABLES, Warehouse
from pitwall.sources.raw import read_delivery

#: Checked tables and the column whose values are their parts.
PART_OF = {"results": "race_id", "pit_stops": "race_id", "lap_times": "race_id", "qualifying": "race_id",
           "race_results": "race_id", "driver_standings": "race_year"}


def _by_delivery(wh: Warehouse, name: str, columns: tuple) -> TableSpec:
    return TableSpec(f"{wh.layer_path('presentation')}/{name}", columns, "delivery", lambda df: df["file_date"])


def history_spec(wh: Warehouse) -> TableSpec:
    return _by_delivery(wh, "load_checks", ("file_date", "table_name", "part", "rows", "repeated", "checked_at"))


def figures_spec(wh: Warehouse) -> TableSpec:
    return _by_delivery(wh, "table_figures", ("file_date", "table_name", "rows", "filled"))


def _counted(rows: DataFrame, table: str) -> DataFrame:
    """Rows per part; for results also the drivers with more than one row in the race."""
    part = F.col(PART_OF[table]).cast("bigint").alias("part")
    if table == "results":
        counts = (rows.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("n")).groupBy(part)
                  .agg(F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("repeated")))
    else:
        counts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("rows"),
                                        F.lit(None).cast("bigint").alias("repeated"))
    return counts.select(F.lit(table).alias("table_name"), "part", "rows", "repeated")


def _table_checks(spark: SparkSession, wh: Warehouse, raw, file_date: str, table: str,
                  before: DataFrame | None) -> DataFrame:
    stored = read_table(spark, wh.spec(table), with_partition=True)
    if before is None or PART_OF[table] != "race_id":
        return _counted(stored, table)
    sent = read_delivery(spark, raw, "results" if table == "race_results" else table, file_date)
    touched = sent.select(race_bucket(F.col("raceId")).alias("race_bucket")).distinct()
    untouched = (before.where(F.col("table_name") == table).withColumn("race_bucket", race_bucket(F.col("part")))
                 .join(F.broadcast(touched), "race_bucket", "left_anti").select("table_name", "part", "rows", "repeated"))
    return _counted(stored.join(F.broadcast(touched), "race_bucket", "left_semi"), table).unionByName(untouched)


def record_load_checks(spark: SparkSession, wh: Warehouse, raw, file_date: str, tables=tuple(PART_OF),
                       everything: bool = False) -> DataFrame:
    """Checks the tables after a delivery's run and keeps the report; returns it.

    A rerun replaces the delivery's entry.  ``everything`` counts all parts anew, for tables that
    changed in other ways than by a delivery's run.
    """
    spec, before = history_spec(wh), {}
    if table_exists(spark, spec) and not everything:
        others = read_table(spark, spec).where(F.col("file_date") != file_date)
        last = {r.table_name: r.at for r in others.groupBy("table_name").agg(F.max("checked_at").alias("at")).collect()}
        before = {t: others.where(F.col("checked_at") == F.lit(at)) for t, at in last.items()}
    checks = reduce(DataFrame.unionByName, [_table_checks(spark, wh, raw, file_date, t, before.get(t))
                                            for t in tables])
    overwrite_partitions(checks.select(F.lit(file_date).alias("file_date"), "*", run_time().alias("checked_at")), spec)
    return load_check_history(spark, wh).where(F.col("file_date") == file_date)


def copy_history(spark: SparkSession, wh: Warehouse, other: Warehouse) -> None:
    """Gives a copy of the tables the history that belongs to them."""
    replace_table(read_table(spark, history_spec(wh)), history_spec(other))


def load_check_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every run's report: file_date, table_name, part, rows and repeated."""
    return read_table(spark, history_spec(wh)).drop("checked_at")


def processed_deliveries(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Dates of the deliveries that the tables hold, in order."""
    if not table_exists(spark, history_spec(wh)):
        return []
    return sorted(r.file_date for r in load_check_history(spark, wh).select("file_date").distinct().collect())


def record_table_figures(spark: SparkSession, wh: Warehouse, file_date: str) -> None:
    """Keeps each table's rows and filled (non-NULL) values, as they are after a delivery's run."""
    parts = []
    for table in ALL_TABLES:
        rows = wh.read(table)
        filled = reduce(lambda a, b: a + b, [F.count(F.col(c)) for c in rows.columns])
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled"))
                     .select(F.lit(file_date).alias("file_date"), F.lit(table).alias("table_name"), "rows", "filled"))
    overwrite_partitions(reduce(DataFrame.unionByName, parts), figures_spec(wh))
