"""Finishing-order model: learn each entry's finishing order from what is known
before the race, train on earlier seasons and score recent ones.

Features (all from before the race):

* grid slot and qualifying position (grid when no qualifying row exists), each
  as a share of the field size;
* the driver's mean relative finishing order over earlier races, career and
  season;
* the team's mean relative finishing order over earlier races of the season.

The model predicts the relative finishing order (order / field size), so races
with very different fields train one model; it is scaled back by the field
size. A pit-lane start (grid 0) counts as the last slot of the field.

"Earlier" frames are ranges over an integer race key that end before the
current race, so an entry never sees its own race. Windows are per driver, per
(driver, season) or per (team, season), so none gathers a whole table. The
model is Spark ML's linear regression with the Huber loss, which behaves like
least absolute deviation for large errors (the target is a median-type order)
and is trained distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key
from paddock.sources.feeds import processed, read_feed

FEATURES = ["grid_share", "quali_share", "driver_form", "driver_season_form", "team_season_form"]


def entry_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result id with the label and pre-race features."""
    e = one_per_key(
        results.select("result_id", "race_id", "driver_id", "constructor_id", "grid", "position_order"), ["result_id"]
    )
    r = races.select("race_id", "race_year", "race_date")
    q = one_per_key(
        qualifying.select("race_id", "driver_id", "position"), ["race_id", "driver_id"]
    ).withColumnRenamed("position", "q_pos")
    field = e.groupBy("race_id").agg(F.count(F.lit(1)).alias("field_size"))
    base = e.join(r, "race_id").join(field, "race_id").join(q, ["race_id", "driver_id"], "left")
    key = (F.unix_date(F.col("race_date")).cast("long") * F.lit(1 << 40)) + F.col("race_id")
    base = base.withColumn("race_key", key)
    before = (Window.unboundedPreceding, -1)
    by_driver = Window.partitionBy("driver_id").orderBy("race_key").rangeBetween(*before)
    by_driver_season = Window.partitionBy("driver_id", "race_year").orderBy("race_key").rangeBetween(*before)
    by_team_season = Window.partitionBy("constructor_id", "race_year").orderBy("race_key").rangeBetween(*before)
    rel = F.col("position_order") / F.col("field_size")
    slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size"))
    return base.select(
        "result_id",
        "race_year",
        F.col("grid").cast("double").alias("grid"),
        (F.coalesce(F.col("q_pos"), slot) / F.col("field_size")).alias("quali_share"),
        F.col("field_size").cast("double").alias("field_size"),
        (slot / F.col("field_size")).alias("grid_share"),
        F.coalesce(F.avg(rel).over(by_driver), F.lit(0.5)).alias("driver_form"),
        F.coalesce(F.avg(rel).over(by_driver_season), F.avg(rel).over(by_driver), F.lit(0.5)).alias(
            "driver_season_form"
        ),
        F.coalesce(F.avg(rel).over(by_team_season), F.lit(0.5)).alias("team_season_form"),
        rel.alias("label"),
    )


def finish_position_model(
    results: DataFrame, races: DataFrame, qualifying: DataFrame, first_scored_season: int = 2020
) -> DataFrame:
    """Train on seasons before ``first_scored_season``; score later entries with grid > 0.

    Without an earlier entry there is nothing to learn from, and no entry is scored.
    """
    feats = entry_features(results, races, qualifying)
    train = feats.where(F.col("race_year") < first_scored_season)
    score = feats.where((F.col("race_year") >= first_scored_season) & (F.col("grid") > 0))
    if train.isEmpty():
        return score.select("result_id", F.lit(None).cast("double").alias("predicted_order")).limit(0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    reg = LinearRegression(featuresCol="features", labelCol="label", loss="huber", epsilon=1.1, maxIter=200)
    model = Pipeline(stages=[assembler, reg]).fit(train)
    return model.transform(score).select(
        "result_id", (F.col("prediction") * F.col("field_size")).alias("predicted_order")
    )


def run_finish_position_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    races = read_feed(spark, tables_dir, "races").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").try_cast("date").alias("race_date")
    )
    return finish_position_model(
        processed(spark, tables_dir, "results"), races, processed(spark, tables_dir, "qualifying")
    )
