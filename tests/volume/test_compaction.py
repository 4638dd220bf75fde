from unittest.mock import patch

from starmart.plans.maintenance import compact
from starmart.plans.plays import match_plays
from starmart.quality.stored_layout import measure_layout
from starmart.storage.scratch import stashed, writing_unsorted
from starmart.warehouse import layout
from starmart.warehouse.tables import FACT_SONGPLAYS
from tests.builders import generate_events_df, generate_songs_df
from tests.comparing import assert_same_rows, get_input_files, tuples


def test_writes_one_directory_per_partition(spark):
    df = spark.range(0, 90, 1, 1).selectExpr("id", "int(id % 3) AS part")
    with writing_unsorted(spark, 3), stashed(df, ["part"]) as stored_df:
        assert [file.split("/")[-2] for file in get_input_files(stored_df)] == [
            "part=0",
            "part=1",
            "part=2",
        ]
        assert_same_rows(stored_df, tuples(df))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_limits_rows_per_sort(spark, warehouse):
    warehouse.append(
        FACT_SONGPLAYS,
        match_plays(
            generate_events_df(spark, 4_000, ts="id"), generate_songs_df(spark, 1)
        ),
    )
    rows_before = tuples(warehouse.read(FACT_SONGPLAYS))
    with patch.object(layout, "_ROWS_PER_SORT", 1_000):
        compact(warehouse, FACT_SONGPLAYS)
    layout_stats = measure_layout(warehouse, FACT_SONGPLAYS).first()
    assert (layout_stats.file_count, layout_stats.unsorted_files) == (4, 0)
    assert_same_rows(warehouse.read(FACT_SONGPLAYS), rows_before)
