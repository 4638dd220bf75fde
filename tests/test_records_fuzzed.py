"""Fuzz test comparing the Spark parser with a Python reference on thousands of corrupted synthetic log lines."""

import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from starmart.operators.frames import literal_frame
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC
from starmart.sources.records import filter_accepted, parse_records
from starmart.warehouse.tables import STAGING_EVENTS, Field
from tests.builders import LOG_KEYS, make_event, log_line
from tests.comparing import tuples

NOISE = [*'{}[]",:\\.-0179eux \té🎵', "null", '""', '"k":', "\\u00"]


class UnspecifiedBehavior(Exception):
    """Raised for duplicate keys, trailing text, a whitespace-padded number or a non-string in a string column."""


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def generate_corrupted_lines(count: int) -> list[str]:
    rng = random.Random(5)
    valid_line = log_line(
        make_event(song='Zoë "🎵"'),
        userId="12",
        registration=1575244800000.0,
        extra={"a": [1, None]},
    )
    lines = []
    for _ in range(count):
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(1, len(line) + 1)
            suffix = rng.choice(
                [
                    "",
                    line[offset + 1 :],
                    line[offset + 5 :],
                    *(rng.choice(NOISE) + line[offset:],) * 4,
                ]
            )
            line = line[:offset] + suffix
        lines.append(line)
    return lines


def plain_value(field: Field, value: object) -> object:
    if value is None or (value == "" and field.type != "string"):
        return None
    if field.type == "string":
        if type(value) is not str:
            raise UnspecifiedBehavior
        in_bounds = len(value.encode(errors="replace")) <= (field.width or math.inf)
        converted = value.encode(errors="replace").decode()
    elif isinstance(value, str) and value != value.strip():
        raise UnspecifiedBehavior
    elif field.type == "double":
        converted = float(str(value))
        in_bounds = math.isfinite(converted)
    elif decimal_match := re.fullmatch(r"decimal\((\d+),0\)", field.type):
        converted = Decimal(str(value)).quantize(Decimal(1), ROUND_HALF_UP)
        in_bounds = abs(converted) < 10 ** int(decimal_match[1])
    else:
        converted = int(str(value))
        bound = 2 ** (31 if field.type == "int" else 63)
        in_bounds = -bound <= converted < bound
    if not in_bounds:
        raise ValueError(value)
    return converted


def reference_parse_line(line: str) -> tuple | None:
    """Return the typed row, or None if the line must be rejected."""

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise UnspecifiedBehavior
        return dict(pairs)

    try:
        record, end = json.JSONDecoder(
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            object_pairs_hook=reject_duplicate_keys,
        ).raw_decode(line)
        if line[end:].strip():
            raise UnspecifiedBehavior
        return tuple(map(plain_value, STAGING_EVENTS.fields, map(record.get, LOG_KEYS)))
    except (ValueError, ArithmeticError):
        return None


def test_spark_parser_matches_reference_parser(spark):
    expected = {}
    for line in generate_corrupted_lines(20_000):
        try:
            expected[line] = reference_parse_line(line)
        except UnspecifiedBehavior:
            continue
    raw_df = literal_frame(
        spark, [(line, line) for line in expected], "line string, raw_record string"
    )

    actual = {
        row[0]: row[1:]
        for row in tuples(filter_accepted(parse_records(raw_df, DEFAULT_EVENT_SPEC)))
    }

    assert 3_000 < len(actual) < len(expected) - 3_000
    assert [line for line, row in expected.items() if actual.get(line) != row] == []
