"""Helpers that prepare a weighted graph for iterative message-passing algorithms."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.joins import SALT, HotKeys, fits_broadcast, skew_join
from starmart.storage.scratch import materialize, stashed


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the same ``weight``."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")


def assign_node_ids(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each ``node`` a numeric ``id``, and map ``src`` and ``dst`` of the materialized ``edges`` to those ids.

    Iterations then shuffle eight bytes per node instead of its string keys. Other node columns are added to the
    edges as ``src_<name>`` and ``dst_<name>``.
    """
    attribute_columns = nodes.drop("node").columns
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    indexed = edges
    for endpoint in ("src", "dst"):
        ids = nodes.selectExpr(
            f"node AS {endpoint}",
            "id",
            *(f"{name} AS {endpoint}_{name}" for name in attribute_columns),
        )
        indexed = (
            skew_join(indexed, ids, [endpoint], hot=HotKeys(edges, [endpoint]))
            .withColumn(endpoint, col("id"))
            .drop("id")
        )
    return nodes, indexed


@dataclass(frozen=True)
class Edges:
    """Edges prepared for joins with per-node values. ``hot`` is None if the values can be broadcast."""

    rows: DataFrame
    hot: HotKeys | None

    def with_source(self, node_values: DataFrame) -> DataFrame:
        """Join each edge to its source node's columns in ``node_values``, keyed by ``src``."""
        if self.hot is None:
            return skew_join(self.rows, node_values, ["src"])
        return self.rows.join(self.hot.replicate(node_values), [SALT, "src"]).drop(SALT)


@contextmanager
def resident_edges(
    edges: DataFrame, nodes: DataFrame, growth: int = 1
) -> Iterator[Edges]:
    """Persist ``edges`` for the duration of the context, so that only per-node values are shuffled.

    Unless the nodes can be broadcast, the edges are partitioned and sorted by source and cached, with hot keys salted.
    Cached partitions lost with an executor are recomputed from the materialized copy. ``growth`` is the expected size
    of later per-node values as a multiple of the size of ``nodes``.
    """
    with stashed(edges) as materialized:
        if fits_broadcast(nodes, growth):
            yield Edges(materialized, None)
            return
        hot_keys = HotKeys(materialized, ["src"])
        partitioned = hot_keys.scatter(materialized).repartition(
            get_shuffle_partitions(edges.sparkSession), SALT, "src"
        )
        partitioned = partitioned.sortWithinPartitions(SALT, "src").persist()
        try:
            yield Edges(partitioned, hot_keys)
        finally:
            partitioned.unpersist()
