"""Message decoding and validation in DuckDB SQL."""

from railtally.schemas import (
    BOARD,
    DELAY,
    INTEGER_FIELDS,
    SCHEDULE,
    TOPICS,
    Topic,
    text_width,
)

PARSED_MESSAGES = """(
    SELECT *, CASE WHEN json_valid(value) THEN
              CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS record
    FROM topic_messages)"""


def _field_sql(name: str) -> str:
    if name not in INTEGER_FIELDS:
        return f"(record ->> '{name}')"
    return f"""(CASE WHEN json_type(record, '{name}') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(record ->> '{name}' AS INT) END)"""


def decode_sql(topic: Topic) -> str:
    fields = ", ".join(f"{_field_sql(name)} AS {name}" for name in topic.fields)
    return (
        f"SELECT msg_id, {fields} FROM {PARSED_MESSAGES} WHERE topic = '{topic.name}'"
    )


def _field_errors_sql(topic: Topic, name: str) -> str:
    if name == "value":
        error_type = "unreadable"
        length = "NULL"
        condition = "record IS NULL"
    elif name in INTEGER_FIELDS:
        error_type, length = "not_integer", "NULL"
        condition = f"(record ->> '{name}') IS NOT NULL AND {_field_sql(name)} IS NULL"
    else:
        error_type = "too_wide"
        length = f"length({_field_sql(name)})"
        condition = f"{length} > {text_width(name)}"
    return f"""SELECT msg_id, '{name}' AS field_name, topic, '{error_type}' AS fault,
                      {length}::INT AS field_length
               FROM parsed WHERE topic = '{topic.name}' AND {condition}"""


DECODED_SCHEDULE = decode_sql(SCHEDULE)
DECODED_BOARD = decode_sql(BOARD)
DECODED_DELAY = decode_sql(DELAY)

MESSAGE_FAULTS = f"WITH parsed AS MATERIALIZED {PARSED_MESSAGES} " + " UNION ALL ".join(
    _field_errors_sql(topic, name)
    for topic in TOPICS
    for name in ("value", *topic.fields)
)
