"""Fuzz tests comparing the parsing of corrupted messages, pages and timestamps with Python's parsers.

All inputs are synthetic and intentionally corrupted.
"""

import json
import random
import re
from contextlib import suppress
from datetime import datetime
from railtally.functions.json import is_object
from railtally.schemas import DELAY
from railtally.sources.messages import decode
from tests.support import frame, collect_sorted_rows, table

SAMPLES = 30_000
NOISE_TOKENS = [*'{}[]",:\\ \n1x', "null", "{}", "[]", '""', ',"item":', "7,", ",7"]


def make_corrupted_copies(texts: list[str]) -> list[str]:
    rng, copies = random.Random(11), []
    for _ in range(SAMPLES):
        text = rng.choice(texts)
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 0, 1, 1, 4, 12])
            text = text[:start] + rng.choice(["", *NOISE_TOKENS]) + text[end:]
        copies.append(text)
    return copies


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_timestamp(text: str) -> datetime | None:
    if re.fullmatch(r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{1,6}", text):
        with suppress(ValueError):
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    return None


def parse_minutes(text: str) -> int | None:
    with suppress(ValueError):
        hours, minutes = text.split(":")
        return int(hours) * 60 + int(minutes)
    return None


def test_decoding_corrupted_messages_matches_python_json_parser(spark):
    values = make_corrupted_copies(
        [
            '{"trn_no": "01", "extra": {"a": [1, "b"]}, "arr_delay": 12, "mrnt_nm": "가선"}',
            '{"dep_delay":{"a":[2]},"trn_no":["x",{}],"arr_delay":-3}',
        ]
    )
    expected = []
    for value in values:
        record = parse_json_object(value)
        delay = (record or {}).get("arr_delay")
        expected.append((value, record is None, delay if type(delay) is int else None))
    messages_df = table(
        spark, "topic_messages", [{"topic": DELAY.name, "value": v} for v in values]
    )
    decoded_df = decode(messages_df, DELAY).select(
        "value", ~is_object("value"), "arr_delay"
    )
    assert set(collect_sorted_rows(decoded_df)) == set(expected)
