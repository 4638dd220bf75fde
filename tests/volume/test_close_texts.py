from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import levenshtein

from starmart.operators import edit_distance
from starmart.operators.edit_distance import edit_distance_join
from starmart.operators.frames import literal_frame
from tests.comparing import assert_same_rows, tuples
from tests.costs import measured


def test_small_blocks_are_not_replicated_per_probe(spark, no_broadcast):
    df = spark.range(3_000).selectExpr("id DIV 3", "md5(string(id))")
    with measured(spark) as metrics:
        matches = edit_distance_join(
            df.toDF("block", "query"), df.toDF("block", "entry"), ["block"], 2
        ).collect()
    assert len(set(matches)) == 3_000
    assert metrics.shuffled_rows < 4 * 3_000


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_join_matches_brute_force_with_mixed_block_sizes(spark, max_distance):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("aé", repeat=length)
    ]
    df = literal_frame(
        spark,
        [(0, text) for text in texts] + [(1, text) for text in texts[:9]],
        "b int, t string",
    )
    queries_df = df.toDF("block", "query")
    entries_df = df.toDF("block", "entry")
    with patch.object(edit_distance, "_SMALL_BLOCK", 10):
        matches_df = edit_distance_join(queries_df, entries_df, ["block"], max_distance)
    pairs_df = queries_df.join(entries_df, "block").withColumn(
        "distance", levenshtein("query", "entry")
    )
    assert_same_rows(
        matches_df.select(*pairs_df.columns).distinct(),
        tuples(pairs_df.filter(f"distance <= {max_distance}")),
    )
