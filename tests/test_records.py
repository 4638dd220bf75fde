"""Tests for raw JSON parsing. The malformed records are synthetic."""

import json
from decimal import Decimal

import pytest

from starmart.operators.frames import literal_frame
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC, PathSpec, PathSpecError
from starmart.sources.records import (
    ACCEPTED,
    BLANK,
    REJECTED,
    filter_accepted,
    parse_records,
)
from starmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS
from tests.builders import make_event, log_line
from tests.comparing import get_physical_plan

ACCEPTED_VALUES = [
    ('{"userId": "7"}', "user_id", 7),
    ('{"userId": 7}', "user_id", 7),
    ('{"userId": ""}', "user_id", None),
    ('{"userId": null}', "user_id", None),
    ('{"userid": 7, "device": {"userId": 8}}', "user_id", None),
    ('{"userId": 9223372036854775807}', "user_id", 2**63 - 1),
    ('{"registration": 1500000000123.0}', "registration", 1500000000123),
    ('{"registration": 2.5}', "registration", 3),
    ('{"registration": 2.49999999999999999999}', "registration", 2),
    ('{"ts": "12345678901234567890"}', "ts", 12345678901234567890),
    ('{"length": "-1.5e2"}', "length", -150.0),
    ('{"song": ""}', "song", ""),
    ('{"song": " \\u00e9\\ud83c\\udfb5\\/\\"\\n"}', "song", ' é🎵/"\n'),
    ('{"song": 1999}', "song", "1999"),
    ('{"song": 12345678.5}', "song", "12345678.5"),
    ('{"song": "1.5E12"}', "song", "1.5E12"),
    ('  {"gender": "éx", "unreadable-record": "x"}  ', "gender", "éx"),
]
BAD_VALUES = [
    ('{"userId": "x"}', "user_id", "x", "bad_number"),
    ('{"userId": 1.5}', "user_id", "1.5", "bad_number"),
    ('{"userId": true}', "user_id", "true", "bad_number"),
    ('{"userId": [1]}', "user_id", "[1]", "bad_number"),
    ('{"status": 2147483648}', "status", "2147483648", "bad_number"),
    (
        '{"registration": 999999999999999.5}',
        "registration",
        "999999999999999.5",
        "bad_number",
    ),
    ('{"ts": "١٢"}', "ts", "١٢", "bad_number"),
    ('{"length": "2f"}', "length", "2f", "bad_number"),
    ('{"length": "1e400"}', "length", "1e400", "bad_number"),
    ('{"gender": "éé"}', "gender", "éé", "too_wide"),
]
NON_OBJECT_RECORDS = [
    "text",
    '{"a": 1',
    "[{}]",
    "null",
    "7",
    '"x"',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": [}',
]


def parse_texts(spark, texts, spec=DEFAULT_EVENT_SPEC):
    return parse_records(
        literal_frame(spark, [(text,) for text in texts], "raw_record string"), spec
    ).collect()


def test_casts_valid_values_to_column_types(spark):
    rows = parse_texts(spark, [text for text, _, _ in ACCEPTED_VALUES])
    for row, (text, column, value) in zip(rows, ACCEPTED_VALUES, strict=True):
        assert (row.outcome, row[column], row.errors, row.raw_record) == (
            ACCEPTED,
            value,
            None,
            None,
        ), text


def test_rejects_records_with_invalid_values(spark):
    rows = parse_texts(spark, [case[0] for case in BAD_VALUES])
    for row, (text, *error) in zip(rows, BAD_VALUES, strict=True):
        assert (row.outcome, row.errors, row.raw_record) == (
            REJECTED,
            [tuple(error)],
            text,
        )


def test_non_object_records_report_one_record_level_error(spark):
    assert [row.errors for row in parse_texts(spark, NON_OBJECT_RECORDS)] == [
        [(None, None, "malformed")]
    ] * len(NON_OBJECT_RECORDS)


def test_only_spaces_tabs_and_line_breaks_are_blank(spark):
    assert [row.outcome for row in parse_texts(spark, ["", " \t\r\n", "\f", " "])] == [
        BLANK
    ] * 2 + [REJECTED] * 2


def test_maps_keys_by_column_name_and_rounds_duration_half_up(spark):
    text = '{\n "Title": "x",\n "year": 0,\n "artist_location": "",\n "duration": 1.000005\n}'
    [row] = parse_texts(spark, [text], PathSpec.by_name(STAGING_SONGS))
    assert (row.title, row.year, row.artist_location, row.duration) == (
        None,
        0,
        "",
        Decimal("1.00001"),
    )


def test_maps_paths_by_position_and_reports_all_column_errors(spark):
    paths = list(DEFAULT_EVENT_SPEC.paths)
    paths[3:6] = ["$.lastName", "$.gender", "$.itemInSession"]
    [row] = parse_texts(
        spark, [log_line(make_event())], PathSpec(STAGING_EVENTS, tuple(paths))
    )
    assert row.errors == [
        ("gender", "Vale", "too_wide"),
        ("item_in_session", "F", "bad_number"),
    ]


def test_nested_paths_traverse_only_objects(spark):
    spec = PathSpec(STAGING_EVENTS, ("$.a.b.c", *DEFAULT_EVENT_SPEC.paths[1:]))
    texts = [
        '{"a": {"b": {"c": "deep"}}}',
        '{"a": {"b": 1}}',
        '{"a": [{"b": {"c": 1}}]}',
        '{"a": "{\\"b\\": 1}"}',
    ]
    assert [row.artist for row in parse_texts(spark, texts, spec)] == [
        "deep",
        None,
        None,
        None,
    ]


def test_filters_do_not_duplicate_json_parsing(spark):
    raw_df = spark.range(3).selectExpr("string(id) AS raw_record")
    filtered_df = filter_accepted(parse_records(raw_df, DEFAULT_EVENT_SPEC)).filter(
        "page = 'NextSong' AND user_id > 0"
    )
    assert get_physical_plan(filtered_df).count("from_json(") == 1


@pytest.mark.parametrize(
    "text",
    [
        '{"jsonpaths": ["$',
        "[]",
        '{"jsonpaths": "$.a"}',
        json.dumps({"jsonpaths": ["$.a"] * 17}),
        json.dumps({"jsonpaths": ["$.a"] * 17 + [5]}),
        json.dumps({"jsonpaths": ["$.a"] * 17 + ["$"]}),
        json.dumps({"jsonpaths": ["$.a"] * 17 + ["$.a'\n"]}),
        json.dumps({"jsonpaths": ["$['a']"] * 18}),
    ],
)
def test_rejects_invalid_path_specs(text):
    with pytest.raises(PathSpecError):
        PathSpec.parse(STAGING_EVENTS, text)


def test_accepts_bracket_notation_when_enabled():
    text = json.dumps({"jsonpaths": ["$['a']['b']"] * 18})
    assert (
        PathSpec.parse(STAGING_EVENTS, text, allow_brackets=True).paths
        == ("$.a.b",) * 18
    )
