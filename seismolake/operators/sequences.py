"""Sequences of earthquakes: events connected by steps that are short in space and time.

Space is cut into cubes and time into periods so small that all events of one cell are linked.
Cells, not events, are then linked and connected, so a swarm of any size costs no more than its cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.operators.aftershocks import DAY_MS, EARTH_KM, grid_cell, placed_events
from seismolake.operators.components import connected

CELL = ["x", "y", "z", "t"]
SPACE = ["px", "py", "pz"]
REACH = {"x": 2, "y": 2, "z": 2, "t": 1}     # linked events are at most so many cells apart
BLOCK = 4                                    # cells along one side of the blocks in which neighbours meet


def _places(events: DataFrame, side_km: float, period: int) -> DataFrame:
    """``events`` with their cell and their place in kilometres from the earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = {"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)}
    return events.select("id", "time", "mag", *[(EARTH_KM * c).alias(name) for name, c in place.items()],
                         *[c.alias(name) for name, c in grid_cell(side_km, period).items()])


def _gap(name: str) -> Column:
    """How far the ranges of two boxes are apart at least."""
    return F.greatest(F.col(f"a_low_{name}") - F.col(f"b_high_{name}"), F.col(f"b_low_{name}") - F.col(f"a_high_{name}"), F.lit(0))


def _span(name: str) -> Column:
    """How far two places in the boxes are apart at most."""
    return F.greatest(F.col(f"a_high_{name}") - F.col(f"b_low_{name}"), F.col(f"b_high_{name}") - F.col(f"a_low_{name}"))


def _squared(part: Callable[[str], Column]) -> Column:
    x, y, z = (part(name) for name in SPACE)
    return x * x + y * y + z * z


def near_cells(cells: DataFrame, chord: float, period: int) -> DataFrame:
    """Pairs of cells, ``a_`` and ``b_``, whose events can be linked; ``sure`` if all of them are.

    Neighbours meet in blocks of cells.  A cell goes to the few blocks that its neighbours can lie in,
    and a block holds a bounded number of cells.
    """
    block = {axis: f"block_{axis}" for axis in CELL}
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in cells.columns])
    for axis, reach in REACH.items():
        ends = [F.floor((F.col(f"a_{axis}") + step) / BLOCK) for step in (-reach, reach)]
        a = a.withColumn(block[axis], F.explode(F.sequence(*ends)))
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in cells.columns],
                     *[F.floor(F.col(axis) / BLOCK).alias(name) for axis, name in block.items()])
    beside = a.join(b, list(block.values())).where("a_first < b_first").drop(*block.values())
    return (beside.where((_squared(_gap) <= chord ** 2) & (_gap("time") <= period))
            .withColumn("sure", (_squared(_span) <= chord ** 2) & (_span("time") <= period)))


def _linked_by_events(pairs: DataFrame, places: DataFrame, chord: float, period: int) -> DataFrame:
    """The ``pairs`` of cells that hold two linked events.  Only events in reach of the other cell are compared."""
    sides = []
    for own, other in ("ab", "ba"):
        to_box = lambda name: F.greatest(F.col(f"{other}_low_{name}") - F.col(name), F.col(name) - F.col(f"{other}_high_{name}"),
                                         F.lit(0))
        inside = pairs.select("a_first", "b_first", *[F.col(f"{own}_{axis}").alias(axis) for axis in CELL],
                              *[f"{other}_{end}_{name}" for end in ("low", "high") for name in [*SPACE, "time"]])
        sides.append(places.join(inside, CELL).where((_squared(to_box) <= chord ** 2) & (to_box("time") <= period))
                     .select("a_first", "b_first", *[F.col(name).alias(f"{own}_{name}") for name in [*SPACE, "time"]]))
    apart = lambda name: F.col(f"a_{name}") - F.col(f"b_{name}")
    return (sides[0].join(sides[1], ["a_first", "b_first"])
            .where((_squared(apart) <= chord ** 2) & (F.abs(apart("time")) <= period)).select("a_first", "b_first").distinct())


def _rooted(rows: DataFrame, name: str, roots: DataFrame) -> DataFrame:
    """``rows`` with the id in column ``name`` replaced by its root."""
    found = roots.select(F.col("id").alias(name), F.col("root").alias("_root"))
    return rows.join(found, name, "left").withColumn(name, F.coalesce("_root", name)).drop("_root")


def earthquake_sequences(latest: DataFrame, store: Callable[[DataFrame], DataFrame], min_mag: float = 1.0,
                         radius_km: float = 50, days: float = 3) -> DataFrame:
    """Every event with its sequence, the number of events in it, and its main shock.

    ``latest`` has one row for each event.  Two events of magnitude ``min_mag`` or more are linked if
    they are at most ``radius_km`` and ``days`` apart; a sequence is all that links connect.  It is named
    for its smallest id.  Its main shock is the strongest event, of equally strong ones the earliest, then
    the one with the smallest id.  An event at an infinite place is a sequence of its own.
    ``store`` writes a table and reads it back.
    """
    period = int(days * DAY_MS)
    # Distances are compared along the straight line through the earth.
    chord = max(2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)), 1e-6)
    places = store(_places(placed_events(latest).where(F.col("mag") >= min_mag), chord * (1 - 1e-9) / math.sqrt(3), period + 1))
    cells = store(places.where("x is not null").groupBy(*CELL).agg(
        F.min("id").alias("first"), *[end(name).alias(f"{label}_{name}") for name in [*SPACE, "time"]
                                      for label, end in (("low", F.min), ("high", F.max))]))
    near = store(near_cells(cells, chord, period))
    roots = connected(near.where("sure").select("a_first", "b_first"), store)
    # What may still connect two groups is looked at event by event.
    ends = near.where("not sure").withColumns({"a_root": F.col("a_first"), "b_root": F.col("b_first")})
    apart = store(_rooted(_rooted(ends, "a_root", roots), "b_root", roots).where("a_root != b_root"))
    joined = _linked_by_events(apart, places, chord, period).join(apart, ["a_first", "b_first"]).select("a_root", "b_root")
    wider = connected(joined, store)
    named = places.join(cells.select(*CELL, "first"), CELL, "left").withColumn("sequence_id", F.coalesce("first", "id"))
    named = store(_rooted(_rooted(named, "sequence_id", roots), "sequence_id", wider).select("id", "time", "mag", "sequence_id"))
    whole = named.groupBy("sequence_id").agg(
        F.count("*").alias("n_events"), F.min(F.struct((-F.col("mag")).alias("weakness"), "time", "id")).alias("main"))
    return named.join(whole, "sequence_id").select("id", "time", "mag", "sequence_id", "n_events", F.col("main.id").alias("main_id"))
