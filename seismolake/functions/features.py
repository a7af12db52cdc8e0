"""Fields of one GeoJSON feature: id, properties, coordinates and the revision token."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismolake.functions.codec import json_kind
from seismolake.schemas import COORDINATES, FEATURE, PROPERTIES

# Text that a number, a truth value, an array or an object leaves when it is read as a string.
_OTHER_JSON = r"(?s)^(-?\d+(\.\d+)?([eE][-+]?\d+)?|true|false|[\[{].*)$"
_TEXT_PROPERTIES = frozenset(f.name for f in PROPERTIES.fields if f.dataType.simpleString() == "string")


def parse_feature(feature_text: Column) -> Column:
    """Feature JSON text to ``struct<id, properties (text), geometry.coordinates (text)>``.

    A numeric id keeps its decimal text.  properties and coordinates stay text so that
    each is parsed on its own and a defect in one cannot hide the other.
    """
    return F.from_json(feature_text, FEATURE)


def parse_properties(properties_text: Column) -> Column:
    """The ten properties by exact key; an absent key or a value of the wrong type is null."""
    return F.from_json(properties_text, PROPERTIES)


def property_value(properties_text: Column, properties: Column, name: str) -> Column:
    """One parsed property.  The parser reads any value as text; only strings are kept as text here."""
    value = properties[name]
    if name not in _TEXT_PROPERTIES:
        return value
    other = value.rlike(_OTHER_JSON) & (json_kind(properties_text, name) != "STRING")
    return F.when(~F.coalesce(other, F.lit(False)), value)


def unpack_coordinates(coordinates_text: Column) -> list[Column]:
    """Longitude, latitude and depth from a coordinate array of any length, never failing."""
    coords = F.from_json(coordinates_text, COORDINATES)
    return [
        F.get(coords, 0).alias("longitude"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 2).alias("depth_km"),
    ]


def version_token(properties_text: Column, updated: Column) -> Column:
    """The revision token compared by change detection.

    0 when properties is null or absent or has no ``updated`` key; the parsed ``updated``
    otherwise, which is null for an explicit null or a non-numeric value.  A number written
    with a fraction, such as ``1700000000000.0``, counts as its whole part.  The flat
    record's ``updated`` is null in both of the first cases; only this token tells them apart.
    """
    has_key = F.coalesce(
        F.array_contains(F.json_object_keys(properties_text), F.lit("updated")), F.lit(False)
    )
    number = F.try_variant_get(F.try_parse_json(properties_text), "$.updated", "double").try_cast("long")
    fraction = F.when(json_kind(properties_text, "updated").rlike("^(DECIMAL|DOUBLE|FLOAT|BIGINT)"), number)
    return (F.when(has_key & updated.isNotNull(), updated).when(has_key, fraction)
            .otherwise(F.lit(0).cast("long")))
