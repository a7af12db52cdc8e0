"""From feed snapshots to observations: reject unreadable documents, explode the features,
flatten each into a flat event record with its revision token.

Each snapshot is one row and one task's work; everything after the explode is a narrow,
row-local projection, so nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions.codec import is_valid_json, parsed_once, starts_object, with_object
from seismolake.functions.features import (
    parse_feature,
    parse_properties,
    property_value,
    unpack_coordinates,
    version_token,
)
from seismolake.schemas import CAPTURE_COLUMNS, PROPERTY_COLUMNS

_DOC_SCHEMA = "array<struct<features: array<string>>>"


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed document) and ``rejected`` to ``(poll_id, body)`` rows.

    Rejected: text that is not JSON (truncated, an HTML page, white space only, an object with
    more text after it), or a JSON
    object whose ``features`` is present, not null and not an array.  Not rejected: ``{}``,
    a null ``features``, an empty body, and JSON that is not an object; they hold no
    features.  The slower validity check runs only on the few documents the main parse flags.
    """
    snapshots = with_object(snapshots, "body", _DOC_SCHEMA, "doc")
    doc = F.col("doc")
    no_list = doc["features"].isNull() & F.get_json_object("body", "$.features").isNotNull()
    flagged = doc.isNull() | no_list
    empty = F.coalesce(F.col("body") == F.lit(""), F.lit(True))
    non_object_json = is_valid_json(F.col("body")) & ~starts_object(F.col("body"))
    rejected = F.when(~flagged, F.lit(False)).when(empty, F.lit(False)).otherwise(~non_object_json)
    return snapshots.withColumn("rejected", rejected)


def good_snapshots(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("rejected"))


def rejected_snapshots(classified: DataFrame) -> DataFrame:
    """The quarantine report: ``(poll_id, body)`` of each rejected snapshot, body unchanged."""
    return classified.where(F.col("rejected")).select("poll_id", "body")


def explode_features(classified: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per feature of every readable snapshot: ``(poll_id, pos, feature)``.

    pos is the 0-based array index; a null element gives a null feature text.  ``carry``
    columns of the snapshot row are kept.
    """
    return good_snapshots(classified).select(
        "poll_id", *carry,
        F.posexplode(F.col("doc.features")).alias("pos", "feature"),
    ).select("poll_id", F.col("pos").cast("int").alias("pos"), "feature", *carry)


def _flat_columns(parsed: Column) -> tuple[list[Column], Column]:
    props_text = parsed["properties"]
    props = parse_properties(props_text)
    columns = ([parsed["id"].alias("id")]
               + [property_value(props_text, props, name).alias(name) for name in PROPERTY_COLUMNS]
               + unpack_coordinates(parsed["geometry"]["coordinates"]))
    return columns, version_token(props_text, props["updated"])


def flatten_features(features: DataFrame, with_version: bool = True,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Flat event records ``(poll_id, pos, id, ten properties, three coordinates[, version])``."""
    features = parsed_once(features, parse_feature(F.col("feature")), "_feature")
    columns, version = _flat_columns(F.col("_feature"))
    extra = [version.alias("version")] if with_version else []
    return features.select("poll_id", "pos", *columns, *extra, *carry)


def drop_missing_id(records: DataFrame) -> DataFrame:
    """Keep features with an id; the empty or blank id is kept as it is."""
    return records.where(F.col("id").isNotNull())


def observations(classified: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Features with an id, flattened, with the revision token: input to change detection."""
    return drop_missing_id(flatten_features(explode_features(classified, carry), carry=carry))


def observations_and_rejects(classified: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Observations and rejected snapshots in one pass over the documents.

    A readable snapshot gives its features with an id, flattened with their revision token;
    a rejected one gives a single row with ``rejected`` set and its ``body`` unchanged.
    Each document is parsed once, whichever kind of row it gives.
    """
    rejected = F.col("rejected")
    items = F.when(rejected, F.array(F.lit(None).cast("string"))).otherwise(F.col("doc.features"))
    exploded = classified.select(
        "poll_id", *carry, "rejected", F.when(rejected, F.col("body")).alias("body"),
        F.posexplode(items).alias("pos", "feature"),
    ).select("poll_id", F.col("pos").cast("int").alias("pos"), "feature", *carry, "rejected", "body")
    flat = flatten_features(exploded, carry=[*carry, "rejected", "body"])
    return flat.where(rejected | F.col("id").isNotNull())


def _any_json(text: Column) -> Column:
    """JSON text as a variant; NaN and infinite numbers, which a variant cannot hold, are read as 0."""
    return F.coalesce(F.try_parse_json(text), F.try_parse_json(
        F.regexp_replace(text, r"([:,\[]\s*)[-+]?(?:NaN|Infinity|INF)\b", "$10")))


def field_types(features: DataFrame) -> DataFrame:
    """Each field of the features and of their properties by JSON type, with its count and first and last poll.

    Features and properties that are no JSON objects have no fields.  Keys keep their exact text.
    """
    parsed = features.select("poll_id", _any_json(F.col("feature")).alias("_own"))
    sections = parsed.select("poll_id", F.explode(F.array(
        F.struct(F.lit("feature").alias("section"), F.col("_own").alias("_object")),
        F.struct(F.lit("properties").alias("section"), F.try_variant_get("_own", "$.properties", "variant").alias("_object")),
    )).alias("_s")).select("poll_id", "_s.*").where(F.schema_of_variant("_object").startswith("OBJECT"))
    fields = sections.lateralJoin(features.sparkSession.tvf.variant_explode(F.col("_object").outer()))
    kind = F.schema_of_variant("value")
    json_type = (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
                 .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
    return (fields.groupBy("section", F.col("key").alias("field"), json_type.alias("json_type"))
            .agg(F.count("*").alias("n_features"), F.min("poll_id").alias("first_poll_id"),
                 F.max("poll_id").alias("last_poll_id")))


def repeat_listings(records: DataFrame) -> DataFrame:
    """``(poll_id, id, n_listings)`` for ids listed at two or more positions of one snapshot.

    Grouping on ``(poll_id, id)`` spreads even a hot id over many groups, one per poll,
    and the count is combined map-side before the shuffle.
    """
    return (records.groupBy("poll_id", "id").agg(F.count("*").alias("n_listings"))
            .where(F.col("n_listings") >= 2))


__all__ = ["classify_snapshots", "good_snapshots", "rejected_snapshots", "explode_features",
           "flatten_features", "drop_missing_id", "observations", "observations_and_rejects",
           "repeat_listings",
           "CAPTURE_COLUMNS"]
