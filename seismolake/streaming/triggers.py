"""Micro-batch triggers: a timer, or one run until caught up."""

from __future__ import annotations

DEFAULT_INGEST_SECONDS = 30
DEFAULT_REFRESH_SECONDS = 10


def trigger(seconds: float | None = DEFAULT_INGEST_SECONDS, until_caught_up: bool = False) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``.

    ``until_caught_up`` processes everything available, possibly in several batches, and
    stops; it suits backfills and on-demand refreshes.  Otherwise a batch starts every
    ``seconds`` until the query is stopped.
    """
    if until_caught_up:
        return {"availableNow": True}
    if seconds is None or seconds <= 0:
        raise ValueError("a timer trigger needs a positive interval")
    return {"processingTime": f"{seconds:g} seconds"}
