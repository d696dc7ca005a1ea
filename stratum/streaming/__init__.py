"""Incremental layer jobs on Structured Streaming."""

from stratum.streaming.deadlines import read_alerts, step_events, watch_deadlines
from stratum.streaming.events import archive_new_events, read_events
from stratum.streaming.incremental import convert_new_files

__all__ = ["archive_new_events", "convert_new_files", "read_alerts", "read_events", "step_events", "watch_deadlines"]
