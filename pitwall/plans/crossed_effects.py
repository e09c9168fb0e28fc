"""Splits a figure into an overall level and the shares of two crossed groups, by penalised least squares.

A race result depends on the driver and on the car, and most drivers sat in several cars.  The shares
a and b and the level m minimise ``sum((value - m - a - b) ** 2) + penalty * (sum(a ** 2) + sum(b ** 2))``.

The second group's shares follow from the first's, so only these are searched for, by conjugate
gradients.  The data enter as counts and sums per pair of groups; each step joins the pairs with the
current direction twice and writes its vectors as a table, so no step depends on those before it.
Vectors have a row per group and grow with the data, so they are joined by shuffles: a broadcast would
collect them on the driver in every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import new_run_folder

#: Two systems are solved side by side: for the values, and for the level.
SYSTEMS = (0, 1)


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def crossed_effects(rows: DataFrame, first: str, second: str, value: str, penalty: float = 10.0,
                    tolerance: float = 1e-6, most_steps: int = 500) -> DataFrame:
    """The level and each first group's share: columns ``first``, ``level`` and ``share``.

    Rows with a NULL value or group take no part.  Steps end once the squared residual has fallen
    to ``tolerance`` squared of where it began; needing more than ``most_steps`` is an error.
    """
    folder = new_run_folder(rows.sparkSession, "crossed-effects")
    rows = rows.select(F.col(first).alias("a"), F.col(second).alias("b"), F.col(value).cast("double").alias("y"))
    pairs = _written(rows.dropna().groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                                         F.sum("y").alias("s")), folder, "pairs")
    seconds = _written(pairs.groupBy("b").agg(F.sum("n").alias("nb"), F.sum("s").alias("sb")), folder, "seconds")

    def through_seconds(vectors: DataFrame | None, columns: dict[str, Column]) -> DataFrame:
        """Per first group: figures of its second groups, each figure shrunk by size and penalty.

        With ``vectors`` the figures are sums over the second group's pairs.
        """
        if vectors is None:
            of_second = seconds.select("b", *[(c / (F.col("nb") + penalty)).alias(k) for k, c in columns.items()])
        else:
            of_second = (pairs.join(vectors.hint("merge"), "a").groupBy("b")
                         .agg(F.sum("n").alias("nb"), *[F.sum(F.col("n") * c).alias(k) for k, c in columns.items()])
                         .select("b", *[(F.col(k) / (F.col("nb") + penalty)).alias(k) for k in columns]))
        return (pairs.join(of_second.hint("merge"), "b").groupBy("a")
                .agg(F.sum("n").alias("na"), F.sum("s").alias("sa"),
                     *[F.sum(F.col("n") * F.col(k)).alias(k) for k in columns]))

    # Right-hand sides: what the first group has beyond its second groups' own means.
    start = through_seconds(None, {"t0": F.col("sb"), "t1": F.col("nb")})
    weight = F.col("na") + penalty
    state = start.select("a", "na", "sa", *[c for i, r in zip(SYSTEMS, (F.col("sa") - F.col("t0"), F.col("na") - F.col("t1")))
                                            for c in (F.lit(0.0).alias(f"x{i}"), r.alias(f"r{i}"), (r / weight).alias(f"p{i}"))])
    state = _written(state, folder, "step-0")
    squares = lambda df: df.agg(*[F.sum(F.col(f"r{i}") ** 2 / weight) for i in SYSTEMS]).first()
    before = begun = squares(state)
    for step in range(1, most_steps + 1):
        if all(not now or now <= tolerance ** 2 * then for now, then in zip(before, begun)):
            break
        along = through_seconds(state.select("a", "p0", "p1"), {f"t{i}": F.col(f"p{i}") for i in SYSTEMS})
        moved = state.join(along.select("a", "t0", "t1").hint("merge"), "a").select(
            *state.columns, *[(weight * F.col(f"p{i}") - F.col(f"t{i}")).alias(f"q{i}") for i in SYSTEMS])
        moved = _written(moved, folder, f"product-{step}")
        curve = moved.agg(*[F.sum(F.col(f"p{i}") * F.col(f"q{i}")) for i in SYSTEMS]).first()
        size = [b / c if c else 0.0 for b, c in zip(before, curve)]
        state = moved.select("a", "na", "sa", *[c for i in SYSTEMS for c in (
            (F.col(f"x{i}") + size[i] * F.col(f"p{i}")).alias(f"x{i}"),
            (F.col(f"r{i}") - size[i] * F.col(f"q{i}")).alias(f"r{i}"), F.col(f"p{i}"))])
        after = squares(state)
        turn = [n / b if b else 0.0 for n, b in zip(after, before)]
        state = state.select("a", "na", "sa", *[c for i in SYSTEMS for c in (
            F.col(f"x{i}"), F.col(f"r{i}"), (F.col(f"r{i}") / weight + turn[i] * F.col(f"p{i}")).alias(f"p{i}"))])
        state, before = _written(state, folder, f"step-{step}"), after
    else:
        raise RuntimeError(f"no solution within {most_steps} steps")
    # The level makes all residuals sum to zero; both systems' shares enter it linearly.
    shares = through_seconds(state.select("a", "x0", "x1"), {f"t{i}": F.col(f"x{i}") for i in SYSTEMS})
    begun = start.select("a", F.col("t0").alias("u0"), F.col("t1").alias("u1"))
    sums = (state.select("a", "x0", "x1").join(shares.hint("merge"), "a").join(begun.hint("merge"), "a")
            .agg(F.sum(F.col("sa") - F.col("na") * F.col("x0") - F.col("u0") + F.col("t0")).alias("s"),
                 F.sum(F.col("na") - F.col("na") * F.col("x1") - F.col("u1") + F.col("t1")).alias("n")).first())
    level = sums.s / sums.n if sums.n else None
    return state.select(F.col("a").alias(first), F.lit(level).cast("double").alias("level"),
                        (F.col("x0") - F.lit(level) * F.col("x1")).cast("double").alias("share"))


def driver_strength(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver: starts, cars, mean finishing order, and the order expected in an average car.

    A car is one team in one season.  Results without an order or a race are left out.
    """
    counted = (results.where(F.col("position_order").isNotNull())
               .join(races.select("race_id", "race_year"), "race_id")
               .select("driver_id", F.struct("constructor_id", "race_year").alias("car"), "position_order"))
    plain = counted.groupBy("driver_id", "car").agg(F.count(F.lit(1)).alias("n"), F.sum("position_order").alias("s"))
    plain = plain.groupBy("driver_id").agg(F.sum("n").alias("starts"), F.count(F.lit(1)).alias("cars"),
                                           (F.sum("s") / F.sum("n")).alias("mean_order"))
    effects = crossed_effects(counted, "driver_id", "car", "position_order", tolerance=1e-4)
    return plain.join(effects.hint("merge"), "driver_id").select("driver_id", "starts", "cars", "mean_order",
                                                   (F.col("level") + F.col("share")).alias("expected_order"))
