import pyarrow.parquet as pq

from starmart.plans.etl import RunAttempt, rebuild_star
from starmart.warehouse.tables import STAGING_TABLES, TABLES
from tests.builders import make_event, song, make_staged_star
from tests.comparing import get_input_files


def test_staged_and_rebuilt_tables_are_compressed_with_zstandard(spark, warehouse):
    RunAttempt(warehouse).fill_all(
        make_staged_star(spark, [make_event()], [song()]), STAGING_TABLES
    )
    rebuild_star(warehouse)
    for table in TABLES:
        footers = [
            footer
            for footer in map(pq.read_metadata, get_input_files(warehouse.read(table)))
            if footer.num_rows
        ]
        assert [footer.row_group(0).column(0).compression for footer in footers] == [
            "ZSTD"
        ]
