"""Reader and column-function edge cases on small files written by the test.
All rows are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paddock.ingest.jobs import read_raw
from paddock.sources.feeds import FEEDS, PIT_STOPS, RACES, RESULTS
from paddock.sources.files import scan_csv_glob, scan_json_lines, scan_json_multiline

AT = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_glob_matching_nothing_is_an_error(spark, scratch):
    _write(f"{scratch}/lap_times/readme.txt", "not a lap file\n")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_csv_glob(spark, f"{scratch}/lap_times/lap_times_split*.csv", FEEDS["lap_times"].raw_schema).count()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_json_multiline(spark, f"{scratch}/q/qualifying_split*.json", FEEDS["qualifying"].raw_schema).count()


def test_glob_reads_only_matching_files(spark, scratch):
    _write(f"{scratch}/lap_times/lap_times_split1.csv", "1,2,3,1,1:20.000,80000\n")
    _write(f"{scratch}/lap_times/lap_times_split2.csv", "1,2,4,,1:21.000,81000\n")
    _write(f"{scratch}/lap_times/other.csv", "9,9,9,9,9:99.999,1\n")
    rows = scan_csv_glob(spark, f"{scratch}/lap_times/lap_times_split*.csv", FEEDS["lap_times"].raw_schema).collect()
    assert sorted((r.lap, r.position) for r in rows) == [(3, 1), (4, None)]


def test_bad_number_becomes_null_and_row_survives(spark, scratch):
    _write(
        f"{scratch}/results.json",
        '{"resultId": 1, "raceId": 2, "driverId": 3, "constructorId": 4, "grid": "pole", "positionText": "1", '
        '"points": 10, "fastestLapSpeed": 21.50}\n',
    )
    row = RESULTS.normalize(scan_json_lines(spark, f"{scratch}/results.json", RESULTS.raw_schema), AT).first()
    assert row.result_id == 1 and row.grid is None and row.points == 10.0
    assert row.fastest_lap_speed == "21.50"
    assert row.ingestion_date == AT.replace(tzinfo=None)


def test_races_bound_by_header_name(spark, scratch):
    # An extra column in the middle and a column order unlike the declared schema.
    _write(
        f"{scratch}/races.csv",
        "raceId,extra,year,round,circuitId,name,date,time,url\n"
        "7,x,2011,1,3,Grand Prix,2011-04-05,17:20:00,u\n"
        "8,y,2011,2,3,Other,2011-04-12,TBC,u\n"
        "9,z,2011,3,3,Third,2011-04-19,\\N,u\n"
        "10,w,2011,4,3,Fourth,2011-04-26, 13:10:00,u\n",
    )
    rows = {r.race_id: r for r in RACES.normalize(read_raw(spark, RACES, f"{scratch}/races.csv"), AT).collect()}
    assert rows[7].race_year == 2011 and rows[7].circuit_id == 3 and rows[7].name == "Grand Prix"
    start = spark.createDataFrame([(rows[7].race_timestamp,)], "t timestamp").select(
        F.date_format(F.col("t"), "yyyy-MM-dd HH:mm:ss").alias("s")
    )
    assert start.first().s == "2011-04-05 17:20:00"
    assert rows[8].race_timestamp is None and rows[9].race_timestamp is None and rows[10].race_timestamp is None


def test_driver_name_null_when_surname_missing(spark, scratch):
    _write(
        f"{scratch}/drivers.json",
        '{"driverId": 1, "driverRef": "a", "name": {"forename": "Ann ", "surname": "Able"}}\n'
        '{"driverId": 2, "driverRef": "b", "name": {"forename": "Bo"}}\n'
        '{"driverId": 3, "driverRef": "c"}\n',
    )
    feed = FEEDS["drivers"]
    rows = {r.driver_id: r.name for r in feed.normalize(read_raw(spark, feed, f"{scratch}/drivers.json"), AT).collect()}
    assert rows == {1: "Ann  Able", 2: None, 3: None}


def test_pit_stops_accept_either_race_key(spark, scratch):
    _write(
        f"{scratch}/pit_stops.json",
        '[\n{"raceId": 5, "driverId": 1, "stop": 1, "lap": 10, "time": "15:00:00", "duration": "1:02.345", '
        '"milliseconds": 62345},\n'
        '{"race_id": 6, "driverId": 2, "stop": 1, "lap": 11, "time": "15:01:00", "duration": "22.1", '
        '"milliseconds": 22100}\n]\n',
    )
    rows = PIT_STOPS.normalize(read_raw(spark, PIT_STOPS, f"{scratch}/pit_stops.json"), AT).collect()
    assert sorted((r.race_id, r.driver_id, r.duration) for r in rows) == [(5, 1, "1:02.345"), (6, 2, "22.1")]
