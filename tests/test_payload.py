"""Tests for payload parsing. The malformed JSON is synthetic and intentionally corrupted."""

from __future__ import annotations

import json

from pyspark.sql.functions import col, isnull

from repo_pulse.functions import payload
from repo_pulse.functions.accounts import IS_BOT
from repo_pulse.functions.labels import extract_label_names
from repo_pulse.sources.tables import create_local_df
from tests.builders import at
from tests.support import tuples

MALFORMED_PAYLOADS = [
    "",
    "null",
    '"text"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 1}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]}',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": tru, "b": 1}',
    '{"unread": "raw\ttab", "a": 1}',
]


def make_payload_df(spark, documents):
    return create_local_df(spark, [(text,) for text in documents], "data string")


def assert_field_values(spark, field, expected):
    """Check ``field`` against ``expected``, which maps the JSON at key "a" to its parsed value."""
    cases = {f'{{"a": {value}}}': result for value, result in expected.items()}
    parsed_df = payload.with_fields(make_payload_df(spark, cases), {"value": field})
    assert dict(tuples(parsed_df, "data", "value")) == cases


def test_payload_is_malformed_unless_single_complete_object(spark):
    valid_payloads = [
        '\n {"a": 1}\n',
        '{"_length": "x", "a": 1}',
        '{"b": "no object", "a": 1}',
    ]
    df = make_payload_df(spark, MALFORMED_PAYLOADS + valid_payloads)
    parsed_df = payload.with_fields(
        df, {"a": payload.text("a"), "c": payload.text("b.c")}
    )
    expected = [(text, True, None) for text in MALFORMED_PAYLOADS] + [
        (text, False, "1") for text in valid_payloads
    ]
    assert tuples(parsed_df, "data", "is_damaged", "a") == sorted(expected)
    malformed_df = payload.with_members(df).filter("members IS NULL").select("data")
    assert tuples(malformed_df) == sorted((text,) for text in MALFORMED_PAYLOADS)


def generate_mutations(text: str) -> set[str]:
    """Return truncations and single-character deletions and insertions at every position."""
    return {
        mutated
        for n in range(len(text) + 1)
        for char in '{}[]",:x1 \\'
        for mutated in (text[:n], text[:n] + text[n + 1 :], text[:n] + char + text[n:])
    }


def parse_or_none(text: str, expected_type: type):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def test_mutated_payload_parsing_matches_strict_parser(spark):
    documents = generate_mutations(
        '{"u":{"id":1,"v":[{}]},"p":[{"s":"a"},2],"z":[null],"t":"é","w":true}'
    )
    fields = {
        "id": payload.count("u.id"),
        "n": payload.array_length("p"),
        "t": payload.text("t"),
    }
    parsed_df = payload.with_members(
        payload.with_fields(make_payload_df(spark, documents), fields)
    )
    for text, is_malformed, *actual in tuples(
        parsed_df.withColumn("members", isnull("members"))
    ):
        value = parse_or_none(text, dict)
        assert is_malformed == actual.pop() == (value is None), text
        value = value or {}
        length = len(value["p"]) if "p" in value else None
        assert actual == [value.get("u", {}).get("id"), length, value.get("t")], text


def test_mutated_page_splitting_matches_strict_parser(spark):
    documents = generate_mutations('[{"id":1,"v":[{}]},null,"{}",[2],{"t":"é"}]')
    for text, objects in tuples(
        payload.with_objects(make_payload_df(spark, documents), "data")
    ):
        elements = parse_or_none(text, list)
        expected = elements and [
            item if isinstance(item, dict) else None for item in elements
        ]
        assert (
            objects and [json.loads(item or "null") for item in objects]
        ) == expected, text


def test_text_extracts_only_scalars_including_json_like_strings(spark):
    expected = {
        '"[cli] crash"': "[cli] crash",
        '"[]"': "[]",
        r'"{\"b\":1}"': '{"b":1}',
        r'"gr\u00f6\u00dfer\n"': "größer\n",
        '""': "",
        "12345678901234567890": "12345678901234567890",
        "true": "true",
        "null": None,
        "[]": None,
        '{"b": 1}': None,
    }
    assert_field_values(spark, payload.text("a"), expected)


def test_time_requires_seconds_time_zone_and_valid_date(spark):
    expected = {
        '"2025-03-31T23:30:00-02:00"': at("2025-04-01 01:30"),
        '"2024-02-29T12:00:00.25Z"': at("2024-02-29 12:00:00.25"),
        '"2025-02-29T12:00:00Z"': None,
        '"2025-01-01T24:00:00Z"': None,
        '"2025-01-01T10:00:00"': None,
        '"2025-01-01"': None,
        r'"2025-01-01T10:00:00Z\n"': None,
        "1700000000": None,
    }
    assert_field_values(spark, payload.time("a"), expected)


def test_count_accepts_up_to_eighteen_digits(spark):
    expected = {
        "7": 7,
        '"007"': 7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "-1": None,
        "3.0": None,
    }
    assert_field_values(
        spark, payload.count("a"), expected | {'" 4"': None, '""': None, "[1]": None}
    )


def test_array_fields_support_mixed_element_types(spark):
    lengths = {
        "[]": 0,
        '[null, 5, {"k": "v"}]': 3,
        '"[1, 2]"': None,
        "{}": None,
        "null": None,
    }
    assert_field_values(spark, payload.array_length("a"), lengths)
    first_values = {
        '[{"k": 5}, 1]': "5",
        '[1, {"k": "v"}]': None,
        '[{"k": []}]': None,
        "[]": None,
    }
    assert_field_values(spark, payload.element_text("a", 0, "k"), first_values)


def test_json_text_minifies_preserves_key_order_and_unescapes_unicode(spark):
    expected = {
        r'[ {"z": 1, "name": "\u00e9 \ud83d\udc1b"} ]': '[{"z":1,"name":"é 🐛"}]',
        r'["\\uD83D", "\"🐛\""]': r'["\\uD83D","\"🐛\""]',
        '"[]"': '"[]"',
        "5": "5",
        "null": None,
    }
    assert_field_values(spark, payload.json_text("a"), expected)


def test_has_key_matches_only_top_level_keys_including_null_values(spark):
    cases = {'{"k": null}': True, '{"a": {"k": 1}}': False, r'{"a": "\"k\": 1"}': False}
    parsed_df = payload.with_fields(
        make_payload_df(spark, cases), {"found": payload.has_key("k")}
    )
    assert dict(tuples(parsed_df, "data", "found")) == cases


def test_with_objects_splits_array_into_objects(spark):
    cases = {
        '[ {"z": 1,\n "a": [ ]}, null, 5, [{}], "{}" ]': [
            '{"z":1,"a":[]}',
            None,
            None,
            None,
            None,
        ],
        r'["\u007b}", " {}"]': [None, None],
        '[1, " {}", {}]': [None, None, "{}"],
        "[]": [],
        '[{"a": 1}, {"a"': None,
        "[] x": None,
        "[],[]": None,
        '{"a": 1}': None,
        "null": None,
        None: None,
    }
    assert (
        dict(tuples(payload.with_objects(make_payload_df(spark, cases), "data")))
        == cases
    )


def test_large_payload_is_not_truncated(spark):
    body = "word " * 500_000
    assert_field_values(spark, payload.text("a"), {f'"{body}"': body})


def test_bot_flag_is_null_only_when_no_field_indicates_bot(spark):
    cases = [
        ("Bot", None, True),
        (None, "ABBOTT", True),
        ("User", "ada", False),
        ("bot", "ada", False),
        ("User", None, None),
        (None, "ada", None),
    ]
    accounts_df = create_local_df(
        spark, cases, "author_type string, author_login string, flag boolean"
    )
    assert accounts_df.filter(f"NOT ({IS_BOT} <=> flag)").isEmpty()


def test_label_names_are_trimmed_lowercased_and_deduplicated(spark):
    cases = {
        '[{"name": " Bug "}, {"name": "BUG"}, {"name": "ÜBER"}]': ["bug", "über"],
        '[{"name": " "}, {"name": null}, {"name": {}}, "bug", null]': [],
        '{"name": "bug"}': [],
        None: [],
    }
    labels_df = make_payload_df(spark, cases).select(
        col("data"), extract_label_names("data")
    )
    assert dict(tuples(labels_df)) == cases
