"""Finishing-order model: held-out quality against the grid baseline."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import model
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_model_beats_grid_on_recent_seasons(spark, sf):
    tables = sf_dir(sf)
    pred = model.run_finish_position_model(spark, tables)
    results = spark.read.parquet(f"{tables}/results.parquet").dropDuplicates(["resultId"])
    races = spark.read.parquet(f"{tables}/races.parquet")
    truth = (
        results.join(races.select("raceId", "year"), "raceId")
        .where((F.col("year") >= 2020) & (F.col("grid") > 0))
        .select(F.col("resultId").alias("result_id"), "grid", "positionOrder")
    )
    joined = truth.join(pred, "result_id", "left")
    assert joined.where(F.col("predicted_order").isNull()).count() == 0
    assert pred.count() == truth.count()
    m = joined.agg(
        F.avg(F.abs(F.col("predicted_order") - F.col("positionOrder"))).alias("mae"),
        F.avg(F.abs(F.col("grid") - F.col("positionOrder"))).alias("grid_mae"),
    ).first()
    print(sf, m)
    assert m.mae <= 0.95 * m.grid_mae
