"""Incremental loads, keyed merges and amended standings."""

import datetime as dt

import pytest

from paddock.plans import careers
from paddock.sinks.catalog import ensure_database, load_partitions
from paddock.sinks.files import sink_parquet_partitioned
from tests.conftest import sf_dir
from tests.oracle import duck


def test_partition_replacement_case(spark, scratch):
    db = "paddock_t6_case"
    ensure_database(spark, db, f"{scratch}/warehouse")
    table = f"{db}.t"
    mode_before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    first = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "value int, part int")
    second = spark.createDataFrame([(8, 2), (9, 3)], "value int, part int")
    load_partitions(first, table, "part")
    load_partitions(second, table, "part")
    expected = [(1, 1), (8, 2), (9, 3)]
    assert sorted(spark.table(table).select("value", "part").collect()) == expected
    # The same batch again with its columns reordered, and an empty batch, change nothing.
    load_partitions(second.select("part", "value"), table, "part")
    load_partitions(second.limit(0), table, "part")
    assert sorted(spark.table(table).select("value", "part").collect()) == expected
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode_before


def test_static_partitioned_write_replaces_everything(spark, scratch):
    path = f"{scratch}/k2"
    sink_parquet_partitioned(spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "value int, part int"), path, "part")
    sink_parquet_partitioned(spark.createDataFrame([(8, 2), (9, 3)], "value int, part int"), path, "part")
    assert sorted(spark.read.parquet(path).select("value", "part").collect()) == [(8, 2), (9, 3)]


def test_approx_distinct_drivers_within_error(spark):
    for sf in ("0.01", "0.1"):
        tables = sf_dir(sf)
        got = dict(careers.run_approx_distinct_drivers_per_season(spark, tables).collect())
        exact = dict(duck(tables).execute(careers.EXACT_DISTINCT_DRIVERS_PER_SEASON_SQL).fetchall())
        assert got.keys() == exact.keys()
        for year, n in exact.items():
            if n < 100:
                assert got[year] == n
            else:
                assert abs(got[year] - n) <= 0.05 * n


def _batch(spark, batch, at, rows):
    """An amendment batch with only the columns that matter set; values are made up for the test."""
    schema = spark.read.parquet(f"{sf_dir('0.01')}/result_amendments.parquet").schema
    filled = [
        tuple({"batchId": batch, "deliveredAt": at, "resultId": i, "raceId": race, "points": points}.get(f.name) for f in schema)
        for i, race, points in rows
    ]
    return spark.createDataFrame(filled, schema)
