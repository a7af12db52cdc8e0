"""seismolake: Spark jobs for feeds of located, revisable events such as earthquake reports.

The library reads overlapping GeoJSON feed snapshots, keeps each event revision once per
version change, publishes the changes as keyed JSON messages, ingests the messages into an
append-only event table and answers the dashboard's questions over that table.  Every step
is a DataFrame transformation, so the same code runs as a batch job or inside a stream.
"""

__all__ = ["schemas", "session"]
