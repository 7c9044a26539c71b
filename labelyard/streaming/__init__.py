"""Streaming jobs. Each resumes from its checkpoint and returns the table it maintains."""

from labelyard.streaming.annotations import stream_shape_export, stream_track_fill
from labelyard.streaming.export_files import stream_warehouse_ingest
from labelyard.streaming.job_feed import (
    stream_accepted_counts,
    stream_stage_counts,
    stream_work_sessions,
)

__all__ = [
    "stream_accepted_counts",
    "stream_shape_export",
    "stream_stage_counts",
    "stream_track_fill",
    "stream_warehouse_ingest",
    "stream_work_sessions",
]
