"""One dashboard refresh: headline metrics, map points and the newest events for a threshold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.operators.analytics import (
    RECENT_LIMIT,
    headline_metrics,
    map_points,
    recent_events,
)


@dataclass
class Dashboard:
    metrics: DataFrame
    points: DataFrame
    recent: DataFrame


def refresh(events: DataFrame, min_mag: float = 0.0, k: int = RECENT_LIMIT) -> Dashboard:
    """The three results of a refresh; each reads only the columns it needs of ``events``."""
    return Dashboard(metrics=headline_metrics(events, min_mag), points=map_points(events, min_mag),
                     recent=recent_events(events, min_mag, k))


def refresh_frame(events: DataFrame, min_mag: float = 0.0, k: int = RECENT_LIMIT) -> DataFrame:
    """``refresh`` as one frame (see ``panel_frame``)."""
    return panel_frame(refresh(events, min_mag, k))


def panel_frame(board: Dashboard) -> DataFrame:
    """A dashboard as one frame: one row per panel item, tagged by ``panel``.

    The metrics row, the map points and the recent list share the columns
    ``panel, rank, total, max_mag, avg_mag, tsunami_flags, lat, lon, when_utc, place, mag, depth_km``.
    """
    cols = ["rank", "total", "max_mag", "avg_mag", "tsunami_flags", "lat", "lon",
            "when_utc", "place", "mag", "depth_km"]

    def shape(df: DataFrame, panel: str) -> DataFrame:
        present = set(df.columns)
        types = {"rank": "int", "total": "long", "max_mag": "double", "avg_mag": "double",
                 "tsunami_flags": "long", "lat": "double", "lon": "double",
                 "when_utc": "timestamp", "place": "string", "mag": "double",
                 "depth_km": "double"}
        return df.select(F.lit(panel).alias("panel"), *[
            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c) for c in cols])

    return (shape(board.metrics, "metrics").unionByName(shape(board.points, "map"))
            .unionByName(shape(board.recent, "recent")))
