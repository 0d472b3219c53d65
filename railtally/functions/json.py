"""Strict parsing and lossless serialization of JSON objects.

Parsing a JSON value into a string field loses its type, and Spark normalizes numbers: 1.50 becomes
1.5. Where that matters, apply :func:`mark_numbers` before parsing to encode numbers as strings with
a marker prefix, then recover the original field values with :func:`own_text`.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from railtally.functions.basics import ColumnOrName, as_column

# Randomly generated per process to prevent accidental or deliberate collisions with input data.
_MARKER = uuid.uuid4().hex

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_END = r"\s*+[,\]}]"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?={_VALUE_END})'
_QUOTED_BRACKET = r'"(?=[\[{]|\\u00[57][bB])'

_CORRUPT_RECORD_COLUMN = "error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse exactly one complete JSON object matching ``schema``, or return null.

    String fields accept any value. ``from_json`` alone is too lenient: it ignores trailing content
    and continues after errors. The input is therefore wrapped in an envelope with a sentinel key,
    which is the next key parsed only if the input is one complete object. Corrupt records are
    discarded.
    """
    wrapped_json = F.concat(
        F.lit('{"frame":{"text":'), text, F.lit(f',"{_MARKER}.":null}}}}')
    )
    envelope_schema = (
        StructType()
        .add("frame", MapType(StringType(), schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def is_valid(parsed: Column) -> Column:
        return parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            F.get(F.map_keys(parsed["frame"]), 1) == f"{_MARKER}."
        )

    # Filter a single-element array to validate and use the result without parsing twice.
    valid_results = F.filter(
        F.array(F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)),
        is_valid,
    )
    return F.get(valid_results, 0)["frame"]["text"]


def is_object(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one complete JSON object."""
    return parse_object(text, StructType()).isNotNull()


def mark_numbers(text: ColumnOrName) -> Column:
    """Encode JSON numbers as marker-prefixed strings. Does not change whether the JSON is valid."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARKER}$2"')


def mark_numbers_if_needed(text: ColumnOrName) -> Column:
    """Apply :func:`mark_numbers`, skipping the rewrite if all numbers are plain digits."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"[-+.eE]\d++{_VALUE_END}"), mark_numbers(text)
    ).otherwise(text)


def mark_quoted_brackets(text: ColumnOrName) -> Column:
    """In valid JSON, mark strings starting with a bracket to tell them from arrays and objects."""
    return F.regexp_replace(text, _QUOTED_BRACKET, f'"{_MARKER}')


def own_text(field: Column) -> Column:
    """Strip markers from a parsed field, restoring string content and original number formatting."""
    unmarked = F.regexp_replace(field, f'"{_MARKER}({_NUMBER})"|{_MARKER}', "$1")
    return F.when(field.contains(_MARKER), unmarked).otherwise(field)


def unquoted_integer(field: Column) -> Column:
    """Parse a marked JSON field as a 32-bit integer. Other values, such as "7" or 7.0, yield null."""
    return F.when(
        field.startswith(_MARKER),
        F.substr(field, F.lit(len(_MARKER) + 1)).try_cast("int"),
    )


def serialize_object(fields: Sequence[ColumnOrName]) -> Column:
    """Serialize fields to single-line JSON, preserving order, nulls and unescaped Korean text."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
