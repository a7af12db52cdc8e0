"""Earthquakes near each other in space and time, found through a grid instead of all pairs.

Places are points of a sphere, in kilometres from its centre.  Space is cut into cubes and time into
periods, so that whatever is close to an event lies in its own cell or in one beside it.  Cubes know
no date line and no poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
DAY_MS = 86_400_000


def _number(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name)


def placed_events(latest: DataFrame) -> DataFrame:
    """``id``, ``time``, ``mag``, ``latitude`` and ``longitude`` of the events that have all of them."""
    return latest.where(F.col("time").isNotNull() & _number("mag") & _number("latitude") & _number("longitude")).select(
        "id", "time", "mag", "latitude", "longitude")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    share = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def grid_cell(side_km: float, period_ms: int) -> dict[str, Column]:
    """The cube ``x``, ``y``, ``z`` and the period ``t`` of an event; null where its place is infinite."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    sides = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = {name: F.floor(EARTH_KM * value / side_km).cast("int") for name, value in sides.items()}
    found = F.abs("latitude") + F.abs("longitude") < F.lit(float("inf"))
    return {**{name: F.when(found, cell) for name, cell in cells.items()},
            "t": F.floor(F.col("time") / period_ms).cast("long")}


def in_near_cells(events: DataFrame, side_km: float, period_ms: int, periods: tuple[int, ...]) -> DataFrame:
    """Each event once for its own cube and the 26 around it, in each of ``periods`` from its own on."""
    beside = F.array(*map(F.lit, (-1, 0, 1)))
    out = events.select("*", *[c.alias(name) for name, c in grid_cell(side_km, period_ms).items()])
    for axis, steps in (("x", beside), ("y", beside), ("z", beside), ("t", F.array(*map(F.lit, periods)))):
        out = out.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    return out


def aftershocks(latest: DataFrame, main_min: float = 5.0, days: float = 30, radius_km: float = 100) -> DataFrame:
    """Every event with the strongest main shock that it followed nearby, if there is one.

    ``latest`` has one row for each event.  A main shock has a magnitude of ``main_min`` or more and
    above the event's, came at most ``days`` before it, and lies within ``radius_km``.  Of equally
    strong ones the earliest counts, then the smallest id.

    Only main shocks are repeated over neighbouring cells, and they are few.  Their matches are
    reduced to the strongest while they are joined.
    """
    events, period = placed_events(latest), int(days * DAY_MS)
    # A straight line through the sphere is shorter than the way around it; the margin covers rounding.
    side = radius_km + 1e-3
    mains = in_near_cells(events.where(F.col("mag") >= main_min), side, max(period, 1), (0, 1)).select(
        *[F.col(c).alias(f"main_{c}") for c in ("id", "time", "mag", "latitude", "longitude")], "x", "y", "z", "t")
    cells = events.select("*", *[c.alias(name) for name, c in grid_cell(side, max(period, 1)).items()])
    lag = F.col("time") - F.col("main_time")
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("main_latitude"), F.col("main_longitude"))
    near = (cells.join(mains, ["x", "y", "z", "t"])
            .where((F.col("main_mag") > F.col("mag")) & (lag > 0) & (lag <= period)).withColumn("distance_km", distance)
            .where(F.col("distance_km") <= radius_km))
    best = near.groupBy("id").agg(F.min(F.struct(
        (-F.col("main_mag")).alias("weakness"), "main_time", "main_id", "distance_km")).alias("main"))
    return events.join(best, "id", "left").select(
        "id", "time", "mag", F.col("main.main_id").alias("main_id"), F.col("main.distance_km").alias("distance_km"),
        (F.col("time") - F.col("main.main_time")).alias("lag_ms"))
