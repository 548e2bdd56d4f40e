"""Session helpers: shared folder, per-run folders and load times."""

import datetime as dt

from paddock.session import load_time, run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder == shared_dir(spark) and spark.sparkContext.getCheckpointDir()
    assert folder == spark.conf.get("spark.checkpoint.dir", folder).rstrip("/")


def test_run_dirs_are_new_each_time(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_load_time_is_utc():
    naive = dt.datetime(2026, 5, 1, 12, 0, 0)
    assert load_time(naive) == naive.replace(tzinfo=dt.timezone.utc)
    other = dt.datetime(2026, 5, 1, 14, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert load_time(other) == naive.replace(tzinfo=dt.timezone.utc)
    assert load_time().tzinfo == dt.timezone.utc


def test_few_tasks_list_many_partition_folders(spark):
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.unset(tasks)
    try:
        shared_dir(spark)
        assert int(spark.conf.get(tasks)) == max(32, 4 * spark.sparkContext.defaultParallelism)
        spark.conf.set(tasks, "7")
        shared_dir(spark)
        assert spark.conf.get(tasks) == "7"
    finally:
        spark.conf.unset(tasks)
