"""Structured Streaming jobs that update warehouse tables from file sources.

Late data is always accepted, so there are no watermarks, and the target tables replace streaming
state. Spark replays an interrupted micro-batch on restart, and every batch step is idempotent, so
rows are neither lost nor duplicated.
"""

from busbar.streaming.bronze import load_bronze
from busbar.streaming.requests import answer_requests

__all__ = [
    "answer_requests",
    "load_bronze",
]
