"""JSON message encoding, decoding and validation for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from railtally.functions.json import (
    mark_numbers,
    own_text,
    parse_object,
    unquoted_integer,
    serialize_object,
)
from railtally.functions.times import to_utc
from railtally.operators.projection import with_computed
from railtally.schemas import INTEGER_FIELDS, Topic, text_width

UNREADABLE = "unreadable"
NOT_INTEGER = "not_integer"
TOO_WIDE = "too_wide"


def encode(
    topic: Topic, created_at: Column, extra_fields: Sequence[str] = ()
) -> Column:
    """Serialize the topic's fields as a JSON message ``value``. ``created_at`` is an ISO string."""
    metadata_cols = F.lit(topic.data_type).alias("data_type"), created_at.alias(
        "created_at"
    )
    return serialize_object(
        [*extra_fields, *topic.record_fields, *metadata_cols]
    ).alias("value")


def decode(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode the messages of one topic, adding the topic's fields as columns.

    Malformed messages are retained: a missing key or a mistyped integer yields null for that field,
    and a value that is not a single complete JSON object yields null for every field.
    """
    return _parse_messages(messages, topic).select(
        *messages.columns, *map(_extract_field, topic.fields)
    )


def decode_and_validate(messages: DataFrame, topic: Topic) -> DataFrame:
    """Like :func:`decode`, with a ``faults`` array of validation errors that prevent storing the
    message unchanged. Each has a ``field_name``, an error type (``fault``) and a ``field_length``.
    """
    parse_error = F.when(F.col("_record").isNull(), _error_struct("value", UNREADABLE))
    errors = F.array_compact(F.array(parse_error, *map(_validate_field, topic.fields)))
    validated = with_computed(_parse_messages(messages, topic), faults=errors)
    return validated.select(
        *messages.columns, *map(_extract_field, topic.fields), "faults"
    )


def to_serving_rows(messages: DataFrame, topic: Topic) -> DataFrame:
    """Convert a topic's messages to rows of its serving table.

    ``id`` is the message's position in the log, and ``created_at`` is the processing time rather
    than the message's own timestamp.
    """
    processed_at = to_utc(F.current_timestamp()).alias("created_at")
    return decode(messages, topic).select(
        F.col("msg_id").alias("id"), *topic.fields, processed_at
    )


def exceeds_column_width(name: str) -> Column:
    """Check whether a decoded string is too long for its serving table column."""
    return F.length(name) > text_width(name)


def _parse_messages(messages: DataFrame, topic: Topic) -> DataFrame:
    # Parse every field as a string so that a type mismatch cannot invalidate the whole record.
    # mark_numbers distinguishes the number 7 from the string "7".
    string_schema = StructType(
        [StructField(name, StringType()) for name in topic.fields]
    )
    topic_messages = messages.filter(F.col("topic") == topic.name)
    return with_computed(
        topic_messages, _record=parse_object(mark_numbers("value"), string_schema)
    )


def _extract_field(name: str) -> Column:
    decoder = unquoted_integer if name in INTEGER_FIELDS else own_text
    return decoder(F.col("_record")[name]).alias(name)


def _validate_field(name: str) -> Column:
    raw_value = F.col("_record")[name]
    if name in INTEGER_FIELDS:
        return F.when(
            raw_value.isNotNull() & unquoted_integer(raw_value).isNull(),
            _error_struct(name, NOT_INTEGER),
        )
    length = F.length(own_text(raw_value))
    return F.when(length > text_width(name), _error_struct(name, TOO_WIDE, length))


def _error_struct(
    field_name: str, error_type: str, length: Column | None = None
) -> Column:
    return F.struct(
        F.lit(field_name).alias("field_name"),
        F.lit(error_type).alias("fault"),
        F.lit(length).cast("int").alias("field_length"),
    )
