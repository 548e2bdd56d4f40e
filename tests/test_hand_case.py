"""A small hand-computed season: ties, a team change, an unclassified entry, an
unknown driver, an unknown circuit and thresholds. The rows are made up for the
test."""

import pytest

from paddock.plans import dominance, rescoring


@pytest.fixture(scope="module")
def feeds(spark):
    circuits = spark.createDataFrame([(1, "Town")], "circuit_id bigint, location string")
    races = spark.createDataFrame(
        [(1, 2000, 1, "North"), (2, 2000, 1, "South"), (3, 2001, 1, "North"), (4, 2001, 99, "East")],
        "race_id bigint, race_year int, circuit_id bigint, name string",
    ).selectExpr("*", "CAST(NULL AS TIMESTAMP) AS race_timestamp")
    drivers = spark.createDataFrame(
        [(1, "Ann A", 7, "GB"), (2, "Bo B", 8, "DE"), (3, "Cy C", 9, "FR"), (4, "Di D", 10, "IT")],
        "driver_id bigint, name string, number int, nationality string",
    )
    constructors = spark.createDataFrame([(1, "Red"), (2, "Blue")], "constructor_id bigint, name string")
    results = spark.createDataFrame(
        [
            (1, 1, 1, 1, 1, 10.0),
            (2, 1, 2, 2, 2, 6.0),
            (3, 1, 3, 2, 10, 0.5),
            (4, 1, 4, 1, None, 0.0),
            (5, 2, 1, 1, 2, 6.0),
            (6, 2, 2, 2, 1, 10.0),
            (7, 2, 3, 1, 11, 0.0),
            (8, 3, 1, 1, 2, 5.0),
            (9, 3, 2, 2, 1, 5.0),
            (10, 3, 99, 1, 3, 4.0),
            (11, 4, 4, 1, 1, 10.0),
        ],
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, position int, points float",
    ).selectExpr("*", "1 AS grid", "1 AS fastest_lap", "CAST(NULL AS STRING) AS time")
    return {"circuits": circuits, "races": races, "drivers": drivers, "constructors": constructors, "results": results}


@pytest.fixture(scope="module")
def scored(feeds):
    return rescoring.calculated_race_results(feeds["results"], feeds["drivers"], feeds["constructors"], feeds["races"])


def test_rescoring(scored):
    got = sorted((r.driver_name, r.race_year, r.calculated_points) for r in scored.collect())
    assert got == sorted(
        [
            ("Ann A", 2000, 10),
            ("Bo B", 2000, 9),
            ("Cy C", 2000, 1),
            ("Ann A", 2000, 9),
            ("Bo B", 2000, 10),
            ("Ann A", 2001, 9),
            ("Bo B", 2001, 10),
            ("Di D", 2001, 10),
        ]
    )


def test_dominant_drivers_in_era(scored):
    got = [tuple(r) for r in dominance.dominant_drivers(scored, years=(2000, 2000), min_races=2).collect()]
    assert sorted(got) == [("Ann A", 19, 2, 9.5), ("Bo B", 19, 2, 9.5)]


def test_ranked_drivers_threshold_before_rank(scored):
    got = [tuple(r) for r in dominance.ranked_drivers(scored, min_races=2).collect()]
    assert got == [("Bo B", 29, 3, 29 / 3, 1), ("Ann A", 28, 3, 28 / 3, 2)]


def test_ranked_teams(scored):
    got = [tuple(r) for r in dominance.ranked_teams(scored, min_races=2).collect()]
    assert got == [("Red", 38, 4, 9.5, 1), ("Blue", 30, 4, 7.5, 2)]


def test_top_driver_seasons(scored):
    got = [tuple(r) for r in dominance.top_driver_seasons(scored, k=1, min_races=2).collect()]
    assert got == [("Bo B", 2000, 19, 2, 9.5), ("Bo B", 2001, 10, 1, 10.0)]


def test_top_team_seasons(scored):
    got = sorted(tuple(r) for r in dominance.top_team_seasons(scored, k=1, min_races=2).collect())
    assert got == [("Red", 2000, 19, 2, 9.5), ("Red", 2001, 19, 2, 9.5)]


def test_top_k_keeps_ties(spark):
    scored = spark.createDataFrame(
        [("A", 2000, 9), ("B", 2000, 9), ("C", 2000, 8)], "driver_name string, race_year int, calculated_points int"
    )
    members = dominance.top_driver_seasons(scored, k=1, min_races=1).collect()
    assert sorted(r.driver_name for r in members) == ["A", "B"]
