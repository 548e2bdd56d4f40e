"""Column expressions shared by the jobs (all built-in Spark functions, no UDFs)."""

from paddock.functions.columns import (
    display_name,
    ingestion_stamp,
    lap_text_ms,
    position_score,
    race_start,
    struct_field,
    when_only,
)

__all__ = [
    "display_name",
    "ingestion_stamp",
    "lap_text_ms",
    "position_score",
    "race_start",
    "struct_field",
    "when_only",
]
