"""Writers: Parquet datasets, managed tables, partition replacement, views, databases."""

from paddock.sinks.catalog import (
    drop_database,
    drop_temp_view,
    dynamic_partition_overwrite,
    ensure_database,
    load_partitions,
    partition_last,
    register_dataset,
    sink_partition_overwrite,
    sink_publish_database,
    sink_table_as_select,
    sink_table_partitioned,
    sink_temp_view,
)
from paddock.sinks.files import sink_parquet, sink_parquet_partitioned

__all__ = [
    "drop_database",
    "drop_temp_view",
    "dynamic_partition_overwrite",
    "ensure_database",
    "load_partitions",
    "partition_last",
    "register_dataset",
    "sink_parquet",
    "sink_parquet_partitioned",
    "sink_publish_database",
    "sink_table_as_select",
    "sink_table_partitioned",
    "sink_temp_view",
]
