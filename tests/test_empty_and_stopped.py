"""Feeds without rows, and loads that were stopped before."""

import pytest
from pyspark.sql import functions as F

from paddock.ingest import jobs
from paddock.plans import model
from paddock.plans.steps import race_partitioned_results
from paddock.sinks.catalog import create_table, run_database
from paddock.sources.feeds import FEEDS
from tests.conftest import sf_dir

TABLES = ("results", "races", "circuits", "drivers", "constructors", "result_amendments", "qualifying")


@pytest.fixture(scope="module")
def without_results(spark, tmp_path_factory):
    """The smallest tables, but no results."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name in TABLES:
        rows = spark.read.parquet(f"{sf_dir('0.001')}/{name}.parquet")
        (rows.limit(0) if name == "results" else rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [ race_partitioned_results, model.run_finish_position_model],
)
def test_a_feed_without_rows_gives_no_rows_of_the_same_types(spark, without_results, job):
    found = job(spark, without_results)
    assert found.count() == 0
    assert found.dtypes == job(spark, sf_dir("0.001")).dtypes


def test_partitions_keep_the_type_of_their_column(spark):
    assert dict(race_partitioned_results(spark, sf_dir("0.001")).dtypes)["raceId"] == "bigint"


def test_an_empty_partitioned_dataset_can_be_published(spark, scratch):
    for name, feed in FEEDS.items():
        empty = spark.createDataFrame([], feed.output_schema(spark))
        jobs.write_processed(empty, f"{scratch}/{name}", feed.partition_by)
    found = jobs.publish_database(spark, scratch, "paddock_empty_feeds", f"{scratch}/warehouse").collect()
    assert {r.row_count for r in found} == {0} and len(found) == len(FEEDS)
    assert dict(spark.table("paddock_empty_feeds.results").dtypes)["race_id"] == "bigint"


def test_a_stopped_write_names_no_table(spark):
    _, database = run_database(spark, "stopped_write")
    failing = spark.range(5).withColumn("x", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        create_table(failing, f"{database}.t")
    assert not spark.catalog.tableExists(f"{database}.t")
    create_table(spark.range(5), f"{database}.t")
    assert spark.table(f"{database}.t").count() == 5
