"""Structured Streaming jobs that update results incrementally as data arrives."""

from basinframe.streaming.gauges import (
    stream_basin_monthly_levels,
    stream_duplicate_audit,
    stream_level_ingest,
    stream_load_gate,
    stream_scaled_levels,
    stream_station_latest,
)
from basinframe.streaming.lab_results import stream_lab_monthly

__all__ = [
    "stream_basin_monthly_levels",
    "stream_duplicate_audit",
    "stream_lab_monthly",
    "stream_level_ingest",
    "stream_load_gate",
    "stream_scaled_levels",
    "stream_station_latest",
]
