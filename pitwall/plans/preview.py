"""What a delivery would do to the processed tables, before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.datasets import DATASETS, FACTS, LINEAGE
from pitwall.plans.ingest import shape_delivery
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.raw import read_delivery

COUNTS = ("inserted", "changed", "unchanged", "removed")


def of_sent_races(rows: DataFrame, race: str, delivery: DataFrame) -> DataFrame:
    """The fact rows of races that a delivery sent; it leaves all others as they are.

    The delivery's race ids are broadcast, so the other races' rows are dropped where they are read.
    """
    sent = delivery.select(F.col("raceId").alias(race)).distinct()
    return rows.join(F.broadcast(sent), race, "left_semi")


def preview_table(name: str, stored: DataFrame | None, delivered: DataFrame, file_date: str) -> DataFrame:
    """One row of counts for a table: delivered rows by what becomes of their key, and removed rows.

    ``delivered`` are processed rows, repeats already dropped.  All columns but those that tell a
    row's origin are compared; NULL equals NULL.  Only snapshots remove rows that they lack.
    """
    spec = DATASETS[name]
    keys, values = list(spec.keys), F.struct(*[c for c in spec.out_columns if c not in LINEAGE])
    new = delivered.select(*keys, values.alias("new"))
    if stored is None:
        both = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    else:
        both = new.join(stored.select(*keys, values.alias("old")), keys, "full_outer")
    came, stood, same = F.col("new").isNotNull(), F.col("old").isNotNull(), F.col("new").eqNullSafe(F.col("old"))
    removed = ~came & stood if spec.kind == "dimension" else F.lit(False)
    cases = (came & ~stood, came & stood & ~same, came & stood & same, removed)
    return both.agg(*[F.count_if(case).alias(c) for c, case in zip(COUNTS, cases)]).select(
        F.lit(file_date).alias("file_date"), F.lit(name).alias("table_name"), *COUNTS)


def preview_delivery(spark: SparkSession, wh: Warehouse, raw, file_date: str) -> DataFrame:
    """Counts for all eight processed tables; nothing is written.

    A delivery that the load would refuse, with two different rows for one key, fails here too.
    """
    def stored(name: str) -> DataFrame | None:
        if not wh.exists(name):
            return None
        rows = wh.read(name)
        return of_sent_races(rows, "race_id", read_delivery(spark, raw, name, file_date)) if name in FACTS else rows

    return reduce(DataFrame.unionByName, [
        preview_table(n, stored(n), shape_delivery(n, read_delivery(spark, raw, n, file_date), ""), file_date)
        for n in DATASETS])
