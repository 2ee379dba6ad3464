"""Structured Streaming loaders."""

from churnlens.streaming.outage_alerts import outage_alerts, start_outage_alerts
from churnlens.streaming.playback_health import playback_health, update_playback_health
from churnlens.streaming.session_load import load_sessions_stream, session_stream

__all__ = [
    "load_sessions_stream",
    "outage_alerts",
    "playback_health",
    "session_stream",
    "start_outage_alerts",
    "update_playback_health",
]
