"""Change capture over landed snapshots, as a batch.

snapshots -> reject unreadable ones -> explode and flatten features -> drop missing ids
-> keep an observation when its version changes -> changes (and per-poll reports).

The only shuffle of the observations is the one change detection needs, keyed on
``(id, poll chunk)`` so that a heavily listed event is spread over many tasks.  Change
detection reads the observations twice (the rows, and one last version per id and chunk),
so a job that gives a work folder has them written there once as Parquet, together with
the rejected snapshots and partitioned by that flag: each document is parsed once, and a
lost executor re-reads typed columns instead of re-parsing documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seismolake.operators.changes import chunk_bounds, chunk_count, detect_changes, with_chunk
from seismolake.operators.features import (
    classify_snapshots,
    observations,
    observations_and_rejects,
    rejected_snapshots,
)
from seismolake.schemas import CAPTURE_COLUMNS
from seismolake.sources.feed import spread_documents


@dataclass
class Capture:
    """The pieces of one capture run, all lazy."""

    polls: DataFrame          # (poll_id, chunk) of every snapshot, rejected and empty ones too
    classified: DataFrame     # snapshots with their parsed document and rejected flag
    observations: DataFrame   # features with an id, flattened, with version and chunk
    changes: DataFrame        # emitted observations with version and chunk
    written_rejects: DataFrame | None = None   # rejects read back from the work folder

    @property
    def rejects(self) -> DataFrame:
        """``(poll_id, body)`` of each rejected snapshot."""
        if self.written_rejects is not None:
            return self.written_rejects
        return rejected_snapshots(self.classified)

    @property
    def records(self) -> DataFrame:
        """Changes in the published column order: ``(poll_id, pos, id, ... depth_km)``."""
        return self.changes.select(*CAPTURE_COLUMNS)


# Polls per chunk of change detection: an id is listed about once per poll, so one
# (id, chunk) group holds about this many rows however hot the id.
POLLS_PER_CHUNK = 10_000

# Stands for the time before all polls.
FIRST_POLL = -(1 << 63)


def capture(snapshots: DataFrame, chunks: int | None = None,
            work_dir: str | None = None, known: DataFrame | None = None,
            seen: Observation | None = None) -> Capture:
    """Plan change capture over ``(poll_id, body)`` snapshots.

    ``chunks`` (by default one per ``POLLS_PER_CHUNK`` polls, at least 64) cuts the polls
    into equal-count ranges for change detection.  With ``work_dir`` (a new folder in
    shared storage) the observations and rejects are written to ``<work_dir>/captured`` at
    once and the rest of the plan reads them; without it the whole capture stays lazy.
    ``known`` has the last ``(id, version)`` of each id before these snapshots, if there were any.
    ``seen`` counts snapshots and features while they are written to ``work_dir``.
    """
    poll_ids = snapshots.select("poll_id")
    if chunks is None:
        chunks = chunk_count(poll_ids.count(), POLLS_PER_CHUNK)
    bounds = chunk_bounds(poll_ids, "poll_id", chunks)
    snaps = with_chunk(spread_documents(snapshots), "poll_id", bounds)
    classified = classify_snapshots(snaps)
    if seen is not None:
        features = F.when(~F.col("rejected"), F.greatest(F.size("doc.features"), F.lit(0))).otherwise(0)
        classified = classified.observe(
            seen, F.count("*").alias("n_snapshots"), F.min("poll_id").alias("first_poll_id"),
            F.max("poll_id").alias("last_poll_id"), F.sum(F.col("rejected").cast("long")).alias("n_rejected"),
            F.sum(features).alias("n_features"))
    written_rejects = None
    if work_dir is None:
        obs = observations(classified, carry=["chunk"])
    else:
        path = f"{work_dir}/captured"
        found = observations_and_rejects(classified, carry=["chunk"])
        found.write.mode("errorifexists").partitionBy("rejected").parquet(path)
        # With its schema given, the folder also reads back when a quiet feed left no file.
        both = snapshots.sparkSession.read.schema(found.schema).parquet(path)
        flag = F.col("rejected")
        obs = both.where(~flag).drop("rejected", "body")
        written_rejects = both.where(flag).select("poll_id", "body")
    history = obs
    if known is not None:
        # A known version stands before every observation of its id, in a chunk of its own.
        before = known.select("id", "version", F.lit(FIRST_POLL).alias("poll_id"),
                              F.lit(-1).alias("pos"), F.lit(-1).alias("chunk"))
        history = obs.unionByName(before, allowMissingColumns=True)
    position = F.col("poll_id").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(11,0)") + F.col("pos")
    changes = detect_changes(history, key="id", version="version", order=("poll_id", "pos"),
                             chunk="chunk", position=position)
    if known is not None:
        changes = changes.where("pos >= 0")
    polls = with_chunk(poll_ids, "poll_id", bounds)
    return Capture(polls=polls, classified=classified, observations=obs, changes=changes,
                   written_rejects=written_rejects)


def write_capture(result: Capture, out_dir: str) -> dict[str, str]:
    """Write the rejects and the changes as two Parquet tables under ``out_dir``."""
    paths = {"rejects": f"{out_dir}/rejects", "changes": f"{out_dir}/changes"}
    result.rejects.write.mode("errorifexists").parquet(paths["rejects"])
    result.changes.select(*CAPTURE_COLUMNS, "version").write.mode("errorifexists").parquet(
        paths["changes"])
    return paths
