"""Session set-up and the shared working folder jobs write into."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time so load stamps and race start times do not
# depend on the machine, adaptive execution so joins pick broadcast or sort-merge
# from measured sizes and skewed shuffle partitions are split at run time. The
# small minimum partition size only matters for small inputs: it keeps a write
# of many small table partitions spread over all cores; large inputs are sized
# by the advisory partition size as usual.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paddock", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_many_folders_per_task(spark: SparkSession) -> None:
    """Let a task list many partition folders of a dataset, unless the session says how many tasks to use.

    By default every folder gets a task of its own, up to 10,000 of them. For a dataset with a
    folder per race, starting the tasks then takes over ten times as long as the listing.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(max(32, 4 * spark.sparkContext.defaultParallelism)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate and output tables there. When the setting is missing
    and the session runs in local mode, a fresh folder is created and kept as the
    session's checkpoint folder; on a cluster the setting must be given, since a
    machine-local folder would not be visible to executors.
    """
    list_many_folders_per_task(spark)
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
        base = context.getCheckpointDir()
    elif not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/paddock-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """The load stamp of a job as an aware UTC time: the given time (naive means UTC), or now."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        return at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc)


def feed_path(tables_dir: str, name: str) -> str:
    """Path of one feed export in a folder holding ``<name>.parquet`` per feed."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
