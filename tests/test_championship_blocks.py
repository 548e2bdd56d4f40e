from pyspark.sql import functions as F

from paddock.plans.championships import blocks_of, championship_decider


def test_blocks_cover_every_number_once(spark):
    runs = spark.range(1, 41).crossJoin(spark.range(1, 41).withColumnRenamed("id", "last")).where("id <= last")
    found = runs.select("id", "last", blocks_of(F.col("id"), F.col("last")).alias("b")).collect()
    assert len(found) == 820
    for row in found:
        numbers = sorted(n for k, b in row.b for n in range(b << k, (b + 1) << k))
        assert numbers == list(range(row.id, row.last + 1))


def test_a_score_held_over_many_races_takes_few_rows(spark):
    (blocks,) = spark.range(1).select(F.size(blocks_of(F.lit(1), F.lit(100_000)))).first()
    assert blocks <= 34


def test_decider_with_drivers_who_miss_races_or_come_late(spark):
    # Made-up season of 9 races: driver 1 wins the first four and stays away, 2 gathers points, 3 comes last.
    points = {(n, 1): 10.0 for n in range(1, 5)} | {(n, 2): 4.0 for n in range(1, 10)} | {(9, 3): 10.0}
    rows = [(2000, n, d, p, sum(q for (m, e), q in points.items() if e == d and m <= n)) for (n, d), p in points.items()]
    progression = spark.createDataFrame(rows, "race_year int, race_id long, driver_id long, race_points double, cumulative_points double").select(
        "race_year", "race_id", F.date_add(F.lit("2000-01-01").cast("date"), F.col("race_id").cast("int")).alias("race_date"), "driver_id", "race_points", "cumulative_points"
    )
    wins = spark.createDataFrame([(2000, 1, 4)], "race_year int, driver_id long, wins long")
    (row,) = championship_decider(progression, wins).collect()
    # After race 8 it is 40 to 32 with 10 to come; after race 9 it is 40 to 36.
    assert (row.race_id, row.driver_id, row.points, row.lead, row.races_left) == (9, 1, 40.0, 4.0, 0)
