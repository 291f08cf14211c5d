"""Structured Streaming jobs: current state per key, as-of answers for
streamed requests and a continuously refreshed snapshot."""
from histsnap.streaming.enquiries import run_asof_answers
from histsnap.streaming.live_snapshot import run_live_snapshot

__all__ = [
    "run_asof_answers",
    "run_live_snapshot",
]
