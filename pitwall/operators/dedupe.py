"""Deduplication by key.

All of these are one window over the key: one shuffle on the key, then a
sort inside each key group.  Key groups are bounded by the number of copies
of one key, so no task holds more than one key's copies at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order) -> list[Column]:
    return [o if isinstance(o, Column) else F.col(o).asc_nulls_last() for o in order]


def dedupe_by_key(df: DataFrame, keys, order, tiebreak: bool = True) -> DataFrame:
    """One row per key: the first by ``order`` (a deterministic ``dropDuplicates``).

    With ``tiebreak`` the remaining columns are appended to the order, so
    the result never depends on the order rows arrive in.  Leave it off
    when rows that tie on ``order`` are known to be verbatim copies.
    """
    tie = ([F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
           if tiebreak else [])
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order), *tie)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys, date_col: str = "file_date",
                   tiebreak: bool = False) -> DataFrame:
    """The row of the latest delivery for each key: the state that upserts in date order leave."""
    return dedupe_by_key(df, keys, [F.col(date_col).desc_nulls_last()], tiebreak)


def dedupe_results_delivery(raw: DataFrame) -> DataFrame:
    """Per delivery, one result per race and driver: the lowest ``resultId`` survives.

    Verbatim repeats collapse with it.  The delivery date is part of the
    key, so several deliveries can be deduplicated in one pass.
    """
    return dedupe_by_key(raw, ["file_date", "raceId", "driverId"], ["resultId"], tiebreak=False)
