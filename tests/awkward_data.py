"""A small edge-case dataset with many nulls, ties, duplicates, boundary values and malformed records.

All data is synthetic, including the deliberately corrupted JSON.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

from starmart.functions.times import DAY_MS, MINUTE_MS
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC
from tests.builders import iso_to_epoch_ms, make_event, log_line, song, make_song_json

# U+FF5E sorts before an emoji by code point, but after it in UTF-16.
ARTISTS = [
    "The Moths",
    "the  moths ",
    "The Mothz",
    "Zoë",
    "Zoë",
    "～",
    "🎵",
    "",
    "Ночь",
]
TITLES = [
    "Night",
    "night",
    "Nigth",
    "Track 🎵1",
    "Track 123",
    "A River Of (Live)",
    "",
    "～",
    "🎵",
    "Intro",
    "It's",
]
TIMESTAMPS = [
    "1970-01-01",
    "2019-12-30 23:59:59.999",
    "2020-02-23 23:30",
    "2020-02-24",
    "2020-02-29 23:58",
    "2020-03-01 23:45",
    "2020-03-08 02:30",
    "2020-03-09",
    "2020-03-24 06:00",
    "2021-01-01",
]
MALFORMED_RECORDS = [
    "",
    " \t",
    "no json",
    '{"artist": "cut',
    "[1, 2]",
    "null",
    '"text"',
    "7",
    "{}",
    "{'a': 1}",
]
LOG_FAULTS = [
    {"userId": ""},
    {"userId": "7"},
    {"userId": "guest"},
    {"userid": "9", "device": {"region": "East"}},
    {"device": '{"region": "only text"}'},
    {"itemInSession": 1.5, "method": "OPTIONS"},
    {"status": 2**31},
    {"sessionId": 2**40},
    {"registration": 1500000000123.5},
    {"registration": 10**15},
    {"length": "1d"},
    {"length": "12.5"},
    {"firstName": "é" * 10},
    {"firstName": "é" * 10 + "x"},
    {"tags": [1, 2], "live": True},
]
SONG_FAULTS = [
    {"duration": 1.000005},
    {"duration": 99999.999995},
    {"year": "1971"},
    {"year": "unknown", "artist_id": "A" * 21},
    {"artist_latitude": ""},
    {"Title": "other case"},
]


def path_specs() -> list[dict]:
    """Return a valid spec under the default name, two mismatched specs and three invalid ones."""
    paths = list(DEFAULT_EVENT_SPEC.paths)
    specs = {
        "events_current": paths,
        "swapped": [*paths[:3], paths[5], paths[3], paths[4], *paths[6:]],
        "nested": [
            *paths[:8],
            "$.device.region",
            "$.page.deeper",
            *paths[10:16],
            "$.userId",
            "$.userid",
        ],
        "short": paths[:-1],
        "indexed": ["$.tags[0]", *paths[1:]],
    }
    raw_specs = {
        name: json.dumps({"jsonpaths": spec}) for name, spec in specs.items()
    } | {"cut": '{"jsonpaths": ["$'}
    return [{"spec_name": name, "raw_text": text} for name, text in raw_specs.items()]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    songs = _with_duplicates(rng, [_random_song(rng) for _ in range(70)])
    events = _with_duplicates(rng, [_random_event(rng) for _ in range(900)])
    # Give two users nearly identical activity so the dataset contains similar listeners.
    events += [
        _with_nulls(rng, row | {"user_id": 30}) for row in events if row["user_id"] == 2
    ]
    return {
        "staging_events": events,
        "staging_songs": songs,
        "log_lines": _generate_log_lines(rng, events),
        "song_files": _generate_song_files(rng, songs),
        "load_error_log": _with_duplicates(
            rng, [_random_load_error(rng) for _ in range(40)]
        ),
        "path_specs": path_specs(),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _skewed_choice(rng: random.Random, values: list):
    """Sample one value with Zipf weights, favouring earlier values."""
    return rng.choices(values, weights=[1 / (rank + 1) for rank in range(len(values))])[
        0
    ]


def _random_event(rng: random.Random) -> dict:
    offset_ms = rng.choice(
        [0, 0, 1, MINUTE_MS, 30 * MINUTE_MS, 60 * MINUTE_MS + 1, DAY_MS, 7 * DAY_MS]
    )
    row = make_event(
        artist=_skewed_choice(rng, ARTISTS),
        song=_skewed_choice(rng, TITLES),
        gender=_skewed_choice(rng, ["F", "M", "", "N/A", "é"]),
        item_in_session=_skewed_choice(rng, [0, 1, 2, 5, 2**31 - 1, -(2**31)]),
        last_name=rng.choice(["Vale", "～", "🎵"]),
        length=_skewed_choice(
            rng,
            [
                200.0,
                201.5,
                202.0,
                60.0,
                120.9,
                0.0,
                -1.0,
                0.5,
                86400.0,
                float("inf"),
                float("nan"),
            ],
        ),
        level=_skewed_choice(rng, ["free", "paid", "Paid", ""]),
        location=_skewed_choice(
            rng, ["Northtown", "northtown", "", "x" * 255, "é" * 128]
        ),
        page=rng.choice(
            ["NextSong"] * 9
            + ["nextsong", "NextSong ", "Home", "Upgrade", "Submit Upgrade"]
        ),
        registration=iso_to_epoch_ms(rng.choice(TIMESTAMPS[1:])),
        session_id=_skewed_choice(rng, [1, 2, 2**40]),
        ts=iso_to_epoch_ms(rng.choice(TIMESTAMPS)) + offset_ms,
        user_agent=_skewed_choice(
            rng, ['"P/1 (Desk; x64) (b)"', "P/1 ( TV", "P/1 ()", "plain", "", "y" * 256]
        ),
        user_id=_skewed_choice(rng, [1, 2, 3, 0, -5, 2**40, *range(10, 22)]),
    )
    return _with_nulls(rng, row)


def _random_song(rng: random.Random) -> dict:
    row = song(
        artist_id=f"AR{rng.randrange(30)}",
        artist_latitude=_skewed_choice(
            rng, [10.5, -0.5, 90.0, -90.0, 91.0, float("nan")]
        ),
        artist_longitude=_skewed_choice(rng, [-20.0, 180.0, 0.0, -180.5]),
        artist_location=_skewed_choice(rng, ["Southtown", "", "Westtown", "é" * 128]),
        artist_name=rng.choice(ARTISTS[:1] + ARTISTS[3:]),
        song_id=f"SO{rng.randrange(45)}",
        title=rng.choice(TITLES[:1] + TITLES[3:]),
        duration=Decimal(rng.choice(["200", "200.00001", "61.5"])),
        year=rng.choice([0, 0, -1, 1969, 1970, 2019]),
    )
    return _with_nulls(rng, row)


def _nullify_non_finite(row: dict) -> dict:
    return {
        name: None if str(value) in ("nan", "inf") else value
        for name, value in row.items()
    }


def _generate_log_lines(rng: random.Random, staged_events: list[dict]) -> list[dict]:
    def make_json_lines(count: int) -> list[str]:
        rows = (
            [_random_event(rng) for _ in range(count)]
            + rng.sample(staged_events, 10)
            + [make_event(user_id=99)]
        )
        return [
            log_line(_nullify_non_finite(row)) for row in _with_duplicates(rng, rows)
        ]

    files = {
        ("log_data/2020/03/2020-03-23-events-0000.json", "2020-03-24"): make_json_lines(
            60
        ),
        ("log_data/2020/03/2020-03-29 a+b%20é [1].json", "2020-03-29 23:59"): [
            *MALFORMED_RECORDS,
            *make_json_lines(20),
        ],
        ("log_data/2020/03/2020-03-30-events-0000.json", "2020-03-30"): ["", "  "],
        ("log_data/2020/04/2020-04-01-events-0000.json", "2020-04-02"): [
            "",
            *make_json_lines(40),
        ],
        ("log_data/2020/04/deeper/faults.json", "2020-04-03"): [
            log_line(make_event(), **fault) for fault in LOG_FAULTS
        ],
    }
    rows = [
        {
            "file_path": path,
            "line_no": line_no,
            "modified_at": datetime.fromisoformat(modified_at),
            "raw_line": line,
        }
        for (path, modified_at), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_song_files(rng: random.Random, staged_songs: list[dict]) -> list[dict]:
    new_songs = [
        _random_song(rng)
        | {"song_id": f"SO{rng.randrange(60)}", "title": rng.choice(TITLES)}
        for _ in range(25)
    ]
    texts = [
        make_song_json(_nullify_non_finite(row))
        for row in _with_duplicates(rng, new_songs + rng.sample(staged_songs, 15))
    ]
    texts += (
        [make_song_json(song(), **fault) for fault in SONG_FAULTS]
        + MALFORMED_RECORDS
        + ["\r\n"]
    )
    return [
        {
            "file_path": f"song_data/{'ABC'[index % 3]}/A/A/TR{index}.json",
            "modified_at": datetime(2020, 3, rng.choice([24, 25])),
            "raw_text": text,
        }
        for index, text in enumerate(texts)
    ]


def _random_load_error(rng: random.Random) -> dict:
    return {
        "load_id": rng.randrange(3),
        "starttime": datetime(2020, 3, 8, rng.choice([1, 2]), 30),
        "table_name": rng.choice(["staging_events", "staging_songs"]),
        "file_path": rng.choice(["a.json", "b.json"]),
        "line_no": rng.randrange(1, 3),
        "column_name": rng.choice([None, "ts"]),
        "raw_value": rng.choice([None, "～", "🎵"]),
        "raw_record": rng.choice([None, "{"]),
        "reason": rng.choice(["malformed", "bad_number"]),
    }
