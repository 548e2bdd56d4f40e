"""Driver and car pace: two effects estimated together from all qualifying sessions.

An entry's pace is its best lap relative to the session's mean. It is explained as a
driver effect plus a car effect, by least squares with a penalty on large effects.
Drivers who change teams, and teams who change drivers, tell the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import lap_text_ms
from paddock.session import run_dir, shared_dir
from paddock.sinks.files import sink_parquet
from paddock.sources.feeds import processed

PENALTY = 10.0
# Squared residual, relative to the first one, at which the effects count as solved.
TOLERANCE = 1e-20

CAR = ["constructor_id", "race_year"]


def relative_laps(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """(driver_id, constructor_id, race_year, y): each entry's best lap in percent above the session's mean."""
    best = qualifying.select(
        "race_id", "driver_id", "constructor_id", F.least(lap_text_ms("q1"), lap_text_ms("q2"), lap_text_ms("q3")).alias("best_ms")
    )
    known = best.where(F.col("best_ms").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
    mean = known.groupBy("race_id").agg(F.avg("best_ms").alias("mean_ms")).where("mean_ms > 0")
    return known.join(mean, "race_id").select("driver_id", *CAR, (100 * F.col("best_ms") / F.col("mean_ms") - 100).alias("y"))


def pace_effects(laps: DataFrame, penalty: float = PENALTY) -> tuple[DataFrame, DataFrame]:
    """Driver effects (driver_id, effect, entries, cars) and car effects (constructor_id, race_year, effect).

    A car's best effect follows from its drivers' effects, which leaves a symmetric
    system in the drivers alone. Conjugate gradients solve it: every round passes the
    drivers' values to their cars and back, two joins over the (driver, car) pairs, and
    only sums reach the driver program.
    """
    shared_dir(laps.sparkSession)
    pairs = laps.groupBy("driver_id", *CAR).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).checkpoint()
    cars = pairs.groupBy(*CAR).agg((F.sum("n") + penalty).alias("weight"), F.sum("y").alias("y")).checkpoint()

    def from_drivers(values: DataFrame, name: str) -> DataFrame:
        """Weighted sums of driver values per car, over the car's weight."""
        sums = pairs.join(values.select("driver_id", F.col(name).alias("value")), "driver_id").groupBy(*CAR).agg(F.sum(F.col("n") * F.col("value")).alias("total"))
        return sums.join(cars.select(*CAR, "weight"), CAR).select(*CAR, (F.col("total") / F.col("weight")).alias("value"))

    def from_cars(values: DataFrame) -> DataFrame:
        return pairs.join(values, CAR).groupBy("driver_id").agg(F.sum(F.col("n") * F.col("value")).alias("through_cars"))

    own = pairs.groupBy("driver_id").agg((F.sum("n") + penalty).alias("weight"), F.sum("y").alias("y"), F.sum("n").alias("entries"), F.count(F.lit(1)).alias("cars"))
    target = own.join(from_cars(cars.select(*CAR, (F.col("y") / F.col("weight")).alias("value"))), "driver_id")
    rest = F.col("y") - F.col("through_cars")
    state = target.select("driver_id", "weight", "entries", "cars", F.lit(0.0).alias("effect"), rest.alias("rest"), (rest / F.col("weight")).alias("step")).checkpoint()

    def squared(rows: DataFrame) -> float:
        return rows.agg(F.sum(F.col("rest") * F.col("rest") / F.col("weight"))).first()[0] or 0.0

    start = size = squared(state)
    while size > TOLERANCE * start:
        pushed = state.join(from_cars(from_drivers(state, "step")), "driver_id")
        pushed = pushed.withColumn("push", F.col("weight") * F.col("step") - F.col("through_cars")).drop("through_cars").checkpoint()
        length = size / pushed.agg(F.sum(F.col("step") * F.col("push"))).first()[0]
        moved = pushed.withColumn("effect", F.col("effect") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("push"))
        before, size = size, squared(moved)
        state = moved.withColumn("step", F.col("rest") / F.col("weight") + (size / before) * F.col("step")).drop("push")
    effects = from_drivers(state, "effect").join(cars, CAR)
    return (
        state.select("driver_id", "effect", "entries", "cars"),
        effects.select(*CAR, (F.col("y") / F.col("weight") - F.col("value")).alias("effect")),
    )


def run_driver_car_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's own pace (100 is average, lower is quicker); the cars' paces are stored beside it."""
    drivers, cars = pace_effects(relative_laps(processed(spark, tables_dir, "qualifying"), processed(spark, tables_dir, "races")))
    folder = run_dir(spark, "driver_car_pace")
    pace = (100 + F.col("effect")).alias("pace")
    sink_parquet(cars.select(*CAR, pace), f"{folder}/car_pace")
    sink_parquet(drivers.select("driver_id", pace, "entries", "cars"), f"{folder}/driver_pace")
    return spark.read.parquet(f"{folder}/driver_pace")
