"""Exact co-occurrence counts for items in baskets.

All public functions take ``basket_items``: distinct rows of ``basket`` and ``item``, which should be materialised
because they are read more than once.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.joins import HotKeys, skew_join
from starmart.operators.ranking import top_k_per_group
from starmart.storage.scratch import materialize

_ITEMS_PER_TILE = 256
_MASK_BITS = 63


def find_frequent_pairs(
    basket_items: DataFrame, min_count: int, tile_items: int = _ITEMS_PER_TILE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with at least ``min_count`` ``shared`` baskets, and each item's basket count.

    Three optimisations limit the quadratic pair explosion in large baskets without changing the result:

    * Items in fewer than ``min_count`` baskets are pruned first.
    * The ``min_count - 1`` largest baskets generate no pairs, since a frequent pair must also occur in another one.
      Their contribution to the count is computed from a per-item bitmask of those baskets instead.
    * Other baskets are split into tiles, and each tile pair is a small, independently partitioned unit of work.
    """
    return _count_unmasked_pairs(
        basket_items, min_count, tile_items, mask_oversized=False
    )[0]


def find_nearest_items(
    basket_items: DataFrame, k: int, min_count: int, tile_items: int = _ITEMS_PER_TILE
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``item`` by Jaccard ``similarity`` of their basket sets.

    The result has ``other``, ``position`` and ``shared``, which is at least ``min_count``. Ties go to the smaller item.

    Up to 63 baskets larger than a tile are masked and generate no pairs. If two items share only masked baskets, the
    bitmasks give the shared count, and the less frequent neighbour is always more similar. So only the ``k + 1`` least
    frequent items per mask are candidates for such pairs. Any remaining large baskets are expanded in tiles.
    """
    pairs, items = _count_unmasked_pairs(
        basket_items, min_count, tile_items, mask_oversized=True
    )
    stack_args = "item_a, item_b, count_a + count_b, item_b, item_a, count_a + count_b"
    candidates = pairs.selectExpr(
        f"stack(2, {stack_args}) AS (item, other, both_counts)", "shared"
    )
    masked_items = items.filter(bit_count("mask") >= min_count)
    if not masked_items.isEmpty():
        # Masks undercount pairs that also share an unmasked basket. Those have an exact count too, so take the max.
        candidates = candidates.unionByName(
            _find_candidates_by_mask(masked_items, k, min_count, tile_items)
        )
        candidates = candidates.groupBy("item", "other", "both_counts").agg(
            F.max("shared").alias("shared")
        )
    scored = candidates.withColumn(
        "similarity", col("shared") / (col("both_counts") - col("shared"))
    )
    return top_k_per_group(scored, ["item"], "similarity", ["other"], k).drop(
        "both_counts"
    )


def _find_candidates_by_mask(
    items: DataFrame, k: int, min_count: int, tile_items: int
) -> DataFrame:
    """Return the least frequent candidate neighbours for each item and number of ``shared`` masked baskets."""

    def select_least_frequent(df: DataFrame, *keys: str) -> DataFrame:
        return top_k_per_group(df, keys, "rarity", ["other"], k + 1).drop("position")

    rarest_per_mask = materialize(
        select_least_frequent(
            items.selectExpr("mask AS other_mask", "item AS other", "-count AS rarity"),
            "other_mask",
        )
    )
    masks = rarest_per_mask.selectExpr("other_mask AS item").distinct()
    set_bits = masks.withColumn("basket", explode(lit(list(range(_MASK_BITS))))).filter(
        "getbit(item, basket) = 1"
    )
    mask_pairs = find_frequent_pairs(materialize(set_bits), min_count, tile_items)
    overlaps = mask_pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (mask, other_mask)", "shared"
    )
    overlaps = overlaps.union(masks.selectExpr("item", "item", "bit_count(item)"))
    mask_candidates = materialize(
        select_least_frequent(
            overlaps.join(rarest_per_mask, "other_mask"), "mask", "shared"
        )
    )
    candidates = skew_join(items, mask_candidates, ["mask"]).filter("item != other")
    return candidates.selectExpr(
        "item", "other", "count - rarity AS both_counts", "shared"
    )


def _count_unmasked_pairs(
    basket_items: DataFrame, min_count: int, tile_items: int, mask_oversized: bool
) -> tuple[DataFrame, DataFrame]:
    """Return frequent pairs that share an unmasked basket, and frequent items with their ``count`` and ``mask``."""
    basket_sizes = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    num_oversized = (
        basket_sizes.filter(col("size") > tile_items).count() if mask_oversized else 0
    )
    masked_baskets = basket_sizes.orderBy(desc("size"), "basket").limit(
        min(max(min_count - 1, num_oversized), _MASK_BITS)
    )
    bit_positions = masked_baskets.selectExpr(
        "posexplode(sort_array(collect_list(basket))) AS (bit, basket)"
    )
    items_with_bits = basket_items.join(broadcast(bit_positions), "basket", "left")
    items = materialize(
        items_with_bits.groupBy("item")
        .agg(
            count("*").alias("count"),
            expr("coalesce(bit_or(shiftleft(1L, bit)), 0L) AS mask"),
        )
        .filter(col("count") >= min_count)
    )
    entries = skew_join(
        items_with_bits.filter(isnull("bit")),
        items,
        ["item"],
        hot=HotKeys(basket_items, ["item"]),
    )
    entries = skew_join(
        entries, basket_sizes, ["basket"], hot=HotKeys(basket_items, ["basket"])
    )
    pairs = _generate_pairs_by_tile(
        entries.withColumn("tiles", ceil(col("size") / tile_items))
    )
    shared_count = count("*") + F.max("in_largest")
    pair_counts = pairs.groupBy("item_a", "item_b", "count_a", "count_b").agg(
        shared_count.alias("shared")
    )
    return pair_counts.filter(col("shared") >= min_count), items


def _generate_pairs_by_tile(entries: DataFrame) -> DataFrame:
    tiles = entries.groupBy(
        "basket", "tiles", pmod(xxhash64("item"), col("tiles")).alias("tile")
    ).agg(collect_list(struct("item", "count", "mask")).alias("entries"))
    replicated = tiles.selectExpr("*", "explode(sequence(0L, tiles - 1)) AS other")
    replicated = replicated.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    tile_pairs = (
        _repartition_and_group(replicated, "basket", "low", "high")
        .agg(collect_list("entries").alias("sides"))
        .filter("low = high OR size(sides) = 2")
    )
    return (
        tile_pairs.selectExpr(
            "low != high AS across",
            "explode(sides[0]) AS x",
            "element_at(sides, -1) AS others",
        )
        .selectExpr("across", "x", "explode(others) AS y")
        .filter("across OR x.item < y.item")
        .selectExpr(
            "least(x.item, y.item) AS item_a",
            "greatest(x.item, y.item) AS item_b",
            "IF(x.item < y.item, x.count, y.count) AS count_a",
            "IF(x.item < y.item, y.count, x.count) AS count_b",
            "bit_count(x.mask & y.mask) AS in_largest",
        )
    )


def find_frequent_triples(
    basket_items: DataFrame, pairs: DataFrame, min_count: int
) -> DataFrame:
    """Return triples ``item_a < item_b < item_c`` with at least ``min_count`` ``shared`` baskets.

    Uses Apriori pruning: a triple is generated only if all three of its pairs are in the frequent ``pairs``.
    The collected arrays hold only frequent items, so their length is bounded by the row count of
    ``basket_items`` divided by ``min_count``.
    """
    adjacency = pairs.groupBy("item_a").agg(collect_list("item_b").alias("partners"))
    paired_items = pairs.select(
        explode(array("item_a", "item_b")).alias("item")
    ).distinct()
    baskets = _repartition_and_group(
        skew_join(basket_items, paired_items, ["item"]), "basket"
    ).agg(collect_list("item").alias("open"))
    for item_col, min_size in (("item_a", 3), ("item_b", 2)):
        exploded = baskets.filter(size("open") >= min_size).withColumn(
            item_col, explode("open")
        )
        hot_items = HotKeys(
            basket_items.withColumnRenamed("item", item_col), [item_col]
        )
        joined = skew_join(
            exploded,
            adjacency.withColumnRenamed("item_a", item_col),
            [item_col],
            hot=hot_items,
        )
        baskets = joined.withColumn("open", array_intersect("partners", "open")).drop(
            "partners"
        )
    triples = baskets.select("item_a", "item_b", explode("open").alias("item_c"))
    return (
        triples.groupBy(*triples.columns)
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_count)
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count to prevent AQE coalescing, as these small rows expand greatly downstream."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
