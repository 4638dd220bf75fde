from datetime import datetime

import pytest

from starmart.functions import times
from starmart.operators.frames import literal_frame
from tests.builders import settings
from tests.comparing import tuples

# Epoch milliseconds, UTC time, ISO week, calendar year, weekday number and name.
CASES = [
    (0, "1970-01-01 00:00:00", 1, 1970, 4, "Thursday"),
    (1541289600000, "2018-11-04 00:00:00", 44, 2018, 0, "Sunday"),
    (1541289600001, "2018-11-04 00:00:00.001", 44, 2018, 0, "Sunday"),
    (1546214400000, "2018-12-31 00:00:00", 1, 2018, 1, "Monday"),
    (1609459200000, "2021-01-01 00:00:00", 53, 2021, 5, "Friday"),
    (1709251199999, "2024-02-29 23:59:59.999", 9, 2024, 4, "Thursday"),
    (1710037800000, "2024-03-10 02:30:00", 10, 2024, 0, "Sunday"),
    (4133980799999, "2100-12-31 23:59:59.999", 52, 2100, 5, "Friday"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_calendar_fields_are_independent_of_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp_col = times.to_timestamp("ts")
        fields = times.calendar_fields(timestamp_col)
        df = literal_frame(
            spark, [case[:1] for case in CASES], "ts decimal(20,0)"
        ).select(
            timestamp_col,
            times.to_date("ts"),
            times.epoch_hour(timestamp_col),
            fields["week"],
            fields["year"],
            fields["weekday"],
            times.weekday_name(fields["weekday"]),
        )
        actual = tuples(df)
    timestamps = [datetime.fromisoformat(case[1]) for case in CASES]
    assert actual == [
        (timestamp, timestamp.date(), case[0] // times.HOUR_MS, *case[2:])
        for timestamp, case in zip(timestamps, CASES, strict=True)
    ]
