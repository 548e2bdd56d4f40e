"""Tyre wear: how much a lap slows as tyres age, told apart from the car getting lighter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key_together
from paddock.plans.laps import CAR, LAP_KEY, laps_in_periods
from paddock.sources.feeds import processed

# A race whose laps and tyre ages move together more closely than this tells nothing apart.
LEAST_INDEPENDENT_SHARE = 1e-12


def laps_with_tyre_age(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """(race_id, driver_id, lap, milliseconds, fitted) of laps run at racing speed on tyres older than one lap.

    ``fitted`` is the lap of the driver's last earlier stop, 0 before the first, so a lap's
    tyre age is ``lap - fitted``. Laps with a stop and laps behind a safety car are left out.
    A stop counts even if the lap it was made on has no time. Laps, stops and the laps that
    cars ran behind a safety car meet in one shuffle, which leaves a car's rows together.
    """
    laps = lap_times.select(*LAP_KEY, "milliseconds")
    stops = pit_stops.select(*LAP_KEY, F.lit(True).alias("stopped"))
    slow = laps_in_periods(lap_times).select(*LAP_KEY, F.lit(True).alias("slow"))
    marks = laps.unionByName(stops, allowMissingColumns=True).unionByName(slow, allowMissingColumns=True)
    seen = one_per_key_together(marks, [*LAP_KEY, "stopped", "slow"], CAR)
    facts = seen.groupBy(*LAP_KEY).agg(*(F.max(c).alias(c) for c in ("milliseconds", "stopped", "slow")))
    earlier = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    fitted = F.coalesce(F.max(F.when(F.col("stopped"), F.col("lap"))).over(earlier), F.lit(0))
    used = F.col("milliseconds").isNotNull() & F.col("stopped").isNull() & F.col("slow").isNull() & (F.col("lap") - F.col("fitted") > 1)
    return facts.withColumn("fitted", fitted).where(used).select(*LAP_KEY, "milliseconds", "fitted")


def tyre_wear(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race, the mean lap, the mean lap on tyres ten laps older, and the mean lap ten laps later.

    Least squares with one constant per driver, a slope per lap and a slope per lap of tyre
    age. Deviations from each driver's own means remove the constants, which leaves two
    unknowns a race: sums per car, then per race, are all that is shuffled. Races in which
    the two slopes cannot be told apart, such as those without stops, give no row.
    """
    n = F.count(F.lit(1))
    values = {"x": F.col("lap").cast("long"), "u": F.col("fitted").cast("long"), "y": F.col("milliseconds").cast("long")}

    def together(a: str, b: str) -> Column:
        # Whole numbers until the division, so that equal columns stay exactly equal.
        return ((n * F.sum(values[a] * values[b]) - F.sum(values[a]) * F.sum(values[b])) / n).alias(a + b)

    pairs = ["xx", "uu", "xu", "xy", "uy"]
    cars = laps_with_tyre_age(lap_times, pit_stops).groupBy(*CAR).agg(n.alias("laps"), F.sum(values["y"]).alias("total"), *(together(*p) for p in pairs))
    races = cars.groupBy("race_id").agg(F.sum("laps").alias("laps"), F.sum("total").alias("total"), *(F.sum(p).alias(p) for p in pairs))
    apart = F.col("xx") * F.col("uu") - F.col("xu") * F.col("xu")
    solved = races.withColumn("apart", apart).where(F.col("apart") > LEAST_INDEPENDENT_SHARE * F.col("xx") * F.col("uu"))
    by_lap = (F.col("xy") * F.col("uu") - F.col("uy") * F.col("xu")) / F.col("apart")
    by_fitted = (F.col("uy") * F.col("xx") - F.col("xy") * F.col("xu")) / F.col("apart")
    mean = F.col("total") / F.col("laps")
    # With age = lap - fitted, the slope of age is that of ``fitted`` with its sign turned.
    return solved.select(
        "race_id", "laps", mean.alias("mean_ms"), (mean - 10 * by_fitted).alias("worn_ms"), (mean + 10 * (by_lap + by_fitted)).alias("later_ms")
    )


def run_tyre_wear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tyre wear of every race, from the lap-time and pit-stop feeds."""
    return tyre_wear(processed(spark, tables_dir, "lap_times"), processed(spark, tables_dir, "pit_stops"))
