"""Readers: raw files, Parquet datasets, catalog tables and the feed declarations."""

from paddock.sources.catalog import scan_table
from paddock.sources.feeds import FEED_ORDER, FEEDS, Feed, processed, processed_feeds, read_feed
from paddock.sources.files import (
    scan_csv_glob,
    scan_csv_header,
    scan_csv_schema,
    scan_json_lines,
    scan_json_multiline,
    scan_parquet,
)

__all__ = [
    "FEEDS",
    "FEED_ORDER",
    "Feed",
    "processed",
    "processed_feeds",
    "read_feed",
    "scan_csv_glob",
    "scan_csv_header",
    "scan_csv_schema",
    "scan_json_lines",
    "scan_json_multiline",
    "scan_parquet",
    "scan_table",
]
