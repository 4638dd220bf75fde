from datetime import datetime

from starmart.plans.maintenance import purge_inactive_users
from starmart.warehouse.tables import STAGING_EVENTS
from tests.builders import generate_events_df
from tests.comparing import assert_same_rows, tuples
from tests.costs import measured


def test_purge_does_not_shuffle_active_user_events(spark, warehouse, no_broadcast):
    events_df = generate_events_df(
        spark, 10_000, user_id="id % 100", ts="IF(id % 100 = 7, 0, ts + id)"
    )
    warehouse.append(STAGING_EVENTS, events_df)
    with measured(spark) as metrics:
        purge_inactive_users(warehouse, datetime(2020, 1, 1))
    assert_same_rows(
        warehouse.read(STAGING_EVENTS), tuples(events_df.filter("user_id != 7"))
    )
    assert metrics.shuffled_rows < 2_000
