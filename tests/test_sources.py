"""Test page, message and broker sources. Malformed bodies and values are synthetic."""

import json

import pytest
from railtally.schemas import BOARD, DELAY, SCHEDULE
from railtally.sources.inputs import read_table
from railtally.sources.messages import decode, decode_and_validate
from tests.support import frame, make_page_body, collect_sorted_rows, table

# Maps each JSON literal to its expected value when decoded into a string field.
EXPECTED_TEXT_BY_LITERAL = {
    **{
        text: text
        for text in ("1.50", "12345678.0", "1e999", "12.0", "-0", "1E+2", "true")
    },
    **{text: text for text in ("9" * 30, '{"a":[1.10,"2.20"]}', '["{"]')},
    **{'"{1.50,}"': "{1.50,}", r'"\u005b\"[x"': '["[x', "null": None},
}


def make_scan_pages(scan_id: int, num_rows: int, total=None) -> list[dict]:
    """Build the response pages for a plan scan of ``num_rows`` trains, 100 per page."""
    items = [{"trn_no": f"{number:05d}"} for number in range(num_rows)]
    return [
        {
            "scan_id": scan_id,
            "page_no": offset // 100 + 1,
            "endpoint": "plan",
            "body": make_page_body(items[offset : offset + 100], total or num_rows),
        }
        for offset in range(0, num_rows, 100)
    ]


def test_type_mismatch_nulls_only_the_invalid_field(spark):
    cases = [
        ('{"trn_no": "01", "progress_pct": 7, "extra": [1]}', "01", 7, []),
        ('{"progress_pct": "7", "trn_no": 12}', "12", None, ["not_integer"]),
        ('{"progress_pct": 7.0, "trn_no": "\\uac00"}', "가", None, ["not_integer"]),
        ('{"progress_pct": 2147483648}', None, None, ["not_integer"]),
        ('{"progress_pct": null, "TRN_NO": "1"}', None, None, []),
        (json.dumps({"trn_no": "9" * 21}), "9" * 21, None, ["too_wide"]),
        ('{"trn_no": 1.' + "0" * 19 + "}", "1." + "0" * 19, None, ["too_wide"]),
        ('{"trn_no":"7","progress_pct":{"a":1,"a":2}}', "7", None, ["not_integer"]),
        ('{"progress_pct": 1e2}', None, None, ["not_integer"]),
        ('{"trn_no":"1"},"26":null}}', None, None, ["unreadable"]),
        ('{"trn_no": 01}', None, None, ["unreadable"]),
        ("{7: 1}", None, None, ["unreadable"]),
        ('{"trn_no": "1"} trailing', None, None, ["unreadable"]),
        ('{"trn_no": "1"}, "progress_pct": 7', None, None, ["unreadable"]),
        ("{'trn_no': '1'}", None, None, ["unreadable"]),
        ('[{"trn_no": "1"}]', None, None, ["unreadable"]),
    ]
    messages = [
        {"msg_id": n, "topic": BOARD.name, "value": case[0]}
        for n, case in enumerate(cases)
    ]
    validated_df = decode_and_validate(table(spark, "topic_messages", messages), BOARD)
    actual = collect_sorted_rows(
        validated_df, "msg_id", "value", "trn_no", "progress_pct", "faults.fault"
    )
    assert [row[1:] for row in actual] == cases


def test_string_field_preserves_raw_text_of_non_string_values(spark):
    values = [
        f'{{"x": "1.50, \\" 2.50}}", "trn_no": {text} }}'
        for text in EXPECTED_TEXT_BY_LITERAL
    ]
    messages = [
        {"msg_id": n, "topic": SCHEDULE.name, "value": value}
        for n, value in enumerate(values)
    ]
    decoded_df = decode(table(spark, "topic_messages", messages), SCHEDULE)
    assert collect_sorted_rows(decoded_df, "msg_id", "trn_no") == list(
        enumerate(EXPECTED_TEXT_BY_LITERAL.values())
    )


def test_decodes_large_message(spark):
    value = json.dumps(
        {"notes": ['"quoted"'] * 50_000, "more": "\n" * 50_000, "arr_delay": -3}
    )
    messages_df = table(
        spark, "topic_messages", [{"topic": DELAY.name, "value": value}]
    )
    assert collect_sorted_rows(decode(messages_df, DELAY), "arr_delay") == [(-3,)]
