"""Message codecs: UTF-8 bytes, the JSON flat record, and the message key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from seismolake.schemas import FLAT_COLUMNS, FLAT_RECORD

# Name of the field that holds the raw text of a value that is not a JSON object.
CORRUPT_FIELD = "_unparsed"

# Names that are numbers in the flat record with a fraction.
_DOUBLES = frozenset(f.name for f in FLAT_RECORD.fields if isinstance(f.dataType, DoubleType))


def decode_utf8(data: Column) -> Column:
    """Bytes to text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(data.cast("string"))


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is one JSON value of any kind (the NaN token allowed)."""
    wrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v string, {CORRUPT_FIELD} string",
                          {"columnNameOfCorruptRecord": CORRUPT_FIELD})
    return F.coalesce(wrapped.isNotNull() & wrapped[CORRUPT_FIELD].isNull(), F.lit(False))


def starts_object(text: Column) -> Column:
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def parse_elements(text: Column, schema) -> Column:
    """``text`` parsed as what stands inside an array of ``schema``."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, {"allowSingleQuotes": "false"})


def only_element(parsed: Column) -> Column:
    """The element of an array that has exactly one, else null."""
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def parse_object(text: Column, schema) -> Column:
    """``text`` as a struct of ``schema`` if it is exactly one JSON object, else null.

    The text is parsed as the only element of an array, so anything before or after the
    object makes it invalid.  A field of the wrong type is null on its own.
    """
    return only_element(parse_elements(text, schema))


def parsed_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """``df`` with the column ``parsed`` as ``name``, computed once for each row.

    A filter on a plain projected column is moved below the projection and repeats its
    expression there.  A column made by ``explode`` is never repeated.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def with_object(df: DataFrame, text: str, schema, name: str) -> DataFrame:
    """``df`` with ``parse_object`` of the column ``text`` as ``name``, each text parsed once."""
    elements = f"_{name}_elements"
    parsed = parsed_once(df, parse_elements(F.col(text), schema), elements)
    return parsed.withColumn(name, only_element(F.col(elements))).drop(elements)


def json_kind(text: Column, field: str) -> Column:
    """Spark's name for the type of a top-level ``field`` of JSON ``text``, such as STRING or BIGINT."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant"))


def parse_record(text: Column) -> Column:
    """Parse JSON text into the flat record; null when the text is not one JSON object.

    Integers widen to doubles, a number read into a string field keeps its text and the NaN
    token gives NaN.  Invalid text, arrays, scalars, empty and null input give null.
    """
    return parse_object(text, ArrayType(FLAT_RECORD))


def is_json_object(parsed: Column, text: Column) -> Column:
    """True when ``text``, parsed by ``parse_record``, is a JSON object."""
    return parsed.isNotNull()


def record_fields(parsed: Column, text: Column) -> list[Column]:
    """The fourteen flat fields of a parsed record, null when the text is not an object.

    The parser reads the quoted words NaN and Infinity as numbers; those are null here, like
    any other quoted number.
    """
    def field(name: str) -> Column:
        value = parsed[name]
        if name in _DOUBLES:
            unusual = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
            value = F.when(~(unusual & text.rlike(rf'"{name}"\s*:\s*"')) | value.isNull(), value)
        return value.alias(name)

    return [field(name) for name in FLAT_COLUMNS]


def encode_record(*columns: str) -> Column:
    """Flat record to UTF-8 JSON bytes, writing every field, nulls included."""
    names = list(columns) or FLAT_COLUMNS
    return F.encode(
        F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"}),
        "UTF-8",
    )


def encode_key(event_id: Column) -> Column:
    """Event id to UTF-8 key bytes; the empty id gives a null key."""
    return F.encode(F.nullif(event_id, F.lit("")), "UTF-8")
