"""Select the highest-scoring root-to-leaf paths in reply trees using only DataFrame functions.

Trees are traversed by pointer jumping: each self-join doubles the ancestor distance, so a thread of n messages takes
about log n joins. These joins carry only ids and sums, never text or arrays, and none uses the tree alone as its key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    nanvl,
    row_number,
    struct,
)

from starmart.operators.frames import union_all
from starmart.operators.joins import skew_join
from starmart.storage.scratch import materialize

BRANCH_COLUMNS = ["leaf_id", "branch_rank", "branch_score"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages, each replying to the previous one.

    Duplicate rows are preserved. Ties on ``turn`` are broken by role and then text, and null turns sort last. All
    scores are 0.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``paths_per_tree`` paths of each tree.

    ``messages`` must have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns
    are ignored. The result has ``tree_id``, ``leaf_id``, ``branch_rank``, ``branch_score``, and each message's 1-based
    ``position``, ``role`` and ``text``. Paths are ranked by mean score, treating null and NaN as 0. Ties are broken by
    the longer path and then the smaller leaf id.

    A message with a null or missing parent is a root. Null tree ids form one tree. Duplicate message ids are resolved
    by keeping the first row ordered by parent, score, role and text. Messages with a null id, messages in a cycle and
    descendants of a cycle are excluded. Empty input returns no rows.
    """
    # Wrap the tree id in a struct to make the join key null-safe.
    tree_key = struct("tree_id").alias("tree")
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    parent_id = col("parent_id").cast(messages.select("message_id").schema[0].dataType)
    valid_messages = messages.filter("message_id IS NOT NULL").select(
        tree_key, "message_id", parent_id, score, "role", "text"
    )
    by_node = valid_messages.toDF(
        "tree", "node", "up", "total", "role", "text"
    ).groupBy("tree", "node")
    edges = by_node.agg(F.min(struct("up", "total")).alias("first")).select(
        "tree", "node", "first.*"
    )
    contents = by_node.agg(F.min(struct("up", "total", "role", "text")).alias("first"))

    edges = materialize(edges.withColumn("length", lit(1).cast("long")))
    paths, jump_tables = _accumulate_path_scores(edges)
    leaves = paths.join(
        edges.selectExpr("tree", "up AS node").distinct(), ["tree", "node"], "left_anti"
    )
    leaves = leaves.withColumn("branch_score", col("total") / col("length"))
    rank_window = Window.partitionBy("tree").orderBy(
        desc("branch_score"), desc("length"), "node"
    )
    top_leaves = leaves.withColumn(
        "branch_rank", row_number().over(rank_window)
    ).filter(f"branch_rank <= {paths_per_tree}")
    path_nodes = _expand_paths(top_leaves, jump_tables).join(contents, ["tree", "node"])
    return path_nodes.select(
        "tree.tree_id", *BRANCH_COLUMNS, "position", "first.role", "first.text"
    )


def _accumulate_path_scores(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path ``length`` and ``total`` score from its root, and the ancestor jump tables.

    Jump table k maps each node to its ancestor 2**k levels up. Each row aggregates ``length`` messages from its own
    node upwards, and ``up`` points to the next ancestor. Joining to that ancestor's row doubles the distance covered.
    """
    resolved_parts, jump_tables = [], []
    state, previous_count = edges, None
    while True:
        unresolved = state.filter("up IS NOT NULL")
        resolved_parts.append(state.filter("up IS NULL"))
        # Each join resolves the shallowest remaining message, so an unchanged count means only cycles remain.
        if (count := unresolved.count()) in (0, previous_count):
            return materialize(union_all(resolved_parts)), jump_tables
        previous_count = count
        jump_tables.append(unresolved.select("tree", "node", "up"))
        ancestors = union_all([*resolved_parts, unresolved]).selectExpr(
            "tree", "node AS up", "struct(up, total, length) AS above"
        )
        joined = skew_join(unresolved, ancestors, ["tree", "up"], "left").selectExpr(
            "tree",
            "node",
            "above.up",
            "total + coalesce(above.total, 0) AS total",
            "length + coalesce(above.length, 0) AS length",
        )
        state = materialize(joined)


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per ``node`` on its path, with the node's ``position``.

    Jump tables are applied from the longest distance to the shortest, each doubling the number of known nodes.
    """
    path_nodes = leaves.withColumn("leaf_id", col("node")).selectExpr(
        "tree", *BRANCH_COLUMNS, "node", "length AS position"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = (
            f"stack(2, node, position, up, position - {1 << level}) AS (node, position)"
        )
        path_nodes = (
            path_nodes.join(jump_table, ["tree", "node"], "left")
            .selectExpr("tree", *BRANCH_COLUMNS, stack_expr)
            .filter("position >= 1")
        )
    return path_nodes
