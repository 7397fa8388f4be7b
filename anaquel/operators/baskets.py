"""Market basket analysis: product pairs, frequent itemsets and affinity groups.

A basket is the set of distinct products sold with the same member, store, date and time. Duplicates
do not affect results and null times must stay null, so ``sales`` should be the raw table.

Regular baskets are small, so each is stored as an array and expanded without a join. Oversized
baskets, such as a shared card's bulk upload under one timestamp, keep one row per product, and the
largest are only probed for candidates generated from other baskets. All counts are exact.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from anaquel.functions.graphs import symmetrize_edges, connected_components
from anaquel.functions.relational import (
    lookup_join,
    alias_columns,
    filter_not_null,
    union_by_name,
)
from anaquel.functions.scalars import total
from anaquel.session import write_out

BASKET_KEYS = ("id_miembro", "id_tienda", "fec_trans", "hra_trans")
MAX_REGULAR_BASKET_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """The baskets in a sales table, split by size."""

    count: int
    #: ``(art_id, baskets)``: the number of baskets containing each product.
    support: DataFrame
    #: ``(products, baskets, assortment)``: each distinct sorted product array among regular
    #: baskets, its basket count and its surrogate key.
    ordinary: DataFrame
    #: ``(basket, art_id)`` for oversized baskets, with ``basket.size``; None if there are none.
    oversized: DataFrame | None
    ordinary_size: int


def find_baskets(
    sales: DataFrame, max_regular_size: int = MAX_REGULAR_BASKET_SIZE
) -> Baskets:
    """Group sales into baskets. ``max_regular_size`` affects performance only, not results."""
    line_items = filter_not_null(sales, *BASKET_KEYS, "art_id").select(
        *BASKET_KEYS, "art_id"
    )
    oversized_keys = write_out(
        line_items.groupBy(*BASKET_KEYS).count().filter(col("count") > max_regular_size)
    )
    basket_count = oversized_keys.count()
    oversized = None
    support_dfs = []
    if basket_count:
        line_items = write_out(line_items.distinct())
        items = lookup_join(line_items, oversized_keys, BASKET_KEYS, "left_semi")
        items_with_size = lookup_join(
            items,
            items.groupBy(*BASKET_KEYS).agg(F.count("*").alias("size")),
            BASKET_KEYS,
        )
        oversized = write_out(
            items_with_size.select(
                struct("size", *BASKET_KEYS).alias("basket"), "art_id"
            )
        )
        support_dfs.append(oversized.select("art_id", lit(1).alias("baskets")))
        line_items = lookup_join(line_items, oversized_keys, BASKET_KEYS, "left_anti")

    regular = write_out(
        line_items.groupBy(*BASKET_KEYS)
        .agg(sort_array(collect_set("art_id")).alias("products"))
        .groupBy("products")
        .agg(F.count("*").alias("baskets"))
        .withColumn("assortment", monotonically_increasing_id())
    )
    basket_count += regular.agg(total("baskets")).first()[0]
    support_dfs.append(regular.select(explode("products").alias("art_id"), "baskets"))
    support = (
        union_by_name(support_dfs)
        .groupBy("art_id")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return Baskets(basket_count, support, regular, oversized, max_regular_size)


def basket_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return pairs ``art_a < art_b`` in at least ``min_baskets`` baskets, with confidence and lift."""
    pairs = _filter_by_min_support(
        _pair_occurrences(baskets, min_baskets), min_baskets
    ).select(
        col("chosen")[0].alias("art_a"),
        col("chosen")[1].alias("art_b"),
        col("baskets").alias("baskets_both"),
    )
    for side in "ab":
        support = baskets.support.toDF(f"art_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, support, f"art_{side}", "inner")
    count_ab = col("baskets_both")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return pairs.withColumns(
        {
            "confidence_a_to_b": count_ab / count_a,
            "confidence_b_to_a": count_ab / count_b,
            "lift": count_ab
            * float(baskets.count)
            / (count_a.cast("double") * count_b),
        }
    )


def product_affinity_groups(
    baskets: Baskets, min_baskets: int = 3, min_confidence: Decimal = Decimal("0.05")
) -> DataFrame:
    """Assign each basket product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and the
    confidence is at least ``min_confidence`` in both directions.
    """
    meets_confidence = (
        col("baskets_both") >= greatest("baskets_a", "baskets_b") * min_confidence
    )
    strong_pairs = basket_pairs(baskets, min_baskets).filter(meets_confidence)
    edges = write_out(strong_pairs.select("art_a", "art_b"))
    degrees = symmetrize_edges(edges, "art_a", "art_b").groupBy("node").count()
    components = connected_components(edges, "art_a", "art_b")
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    connected_nodes = lookup_join(
        components.join(degrees, "node"), component_sizes, "component"
    )
    return baskets.support.join(
        connected_nodes, col("art_id") == col("node"), "left"
    ).select(
        "art_id",
        coalesce("component", "art_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        zeroifnull("count").alias("link_count"),
    )


def frequent_product_sets(baskets: Baskets, min_baskets: int = 10) -> DataFrame:
    """Return all itemsets of three or more products found in at least ``min_baskets`` baskets.

    Each iteration extends only the frequent itemsets by one product (the Apriori principle).
    Candidates are counted as they are generated, and only occurrences of frequent ones are stored.
    """
    occurrences = _pair_occurrences(baskets, min_baskets)
    levels = [write_out(_filter_by_min_support(occurrences, min_baskets))]
    while not levels[-1].isEmpty():
        frequent_itemsets = levels[-1].select("chosen")
        frequent_occurrences = write_out(
            lookup_join(
                occurrences.drop("products"), frequent_itemsets, "chosen", "left_semi"
            )
        )
        extended_dfs = [
            _extend_regular_itemsets(
                _with_following_products(frequent_occurrences, baskets.ordinary)
            )
        ]
        if baskets.oversized is not None:
            extended_dfs.append(
                _extend_oversized_itemsets(
                    frequent_occurrences, levels[-1], baskets.oversized
                )
            )
        occurrences = union_by_name(extended_dfs)
        levels.append(write_out(_filter_by_min_support(occurrences, min_baskets)))
    return (
        union_by_name(levels)
        .filter(size("chosen") > 2)
        .select(
            array_join(col("chosen").cast("array<string>"), ",").alias("product_set"),
            size("chosen").alias("set_size"),
            "baskets",
            (col("baskets") / max(baskets.count, 1)).alias("support"),
        )
    )


# An occurrence is a sorted itemset (``chosen``) weighted by a basket count (``baskets``). Its source
# is identified by ``assortment`` for regular baskets and by ``basket`` for oversized ones.


def _filter_by_min_support(occurrences: DataFrame, min_baskets: int) -> DataFrame:
    support_counts = occurrences.groupBy("chosen").agg(
        F.sum("baskets").alias("baskets")
    )
    return support_counts.filter(col("baskets") >= min_baskets)


def _pair_occurrences(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return all occurrences of pairs that can reach ``min_baskets``, using prefix filtering.

    If a pair shares n baskets, the smallest is not among the n - 1 largest of either product. Each
    product's n - 1 largest oversized baskets (its suffix) are therefore skipped when generating
    candidates, which avoids expanding a few huge baskets, and only probed to complete the counts.
    """
    empty_itemsets = baskets.ordinary.withColumn(
        "chosen", array().cast("array<bigint>")
    )
    occurrences = _extend_regular_itemsets(_extend_regular_itemsets(empty_itemsets))
    if baskets.oversized is None:
        return occurrences

    size_rank = row_number().over(Window.partitionBy("art_id").orderBy(desc("basket")))
    suffix_items = baskets.oversized.withColumn("place", size_rank).filter(
        col("place") < min_baskets
    )
    prefix_items = baskets.oversized.join(
        suffix_items, ["basket", "art_id"], "left_anti"
    )
    occurrences = union_by_name(
        [occurrences, _generate_tiled_pairs(prefix_items, baskets.ordinary_size)]
    )

    candidates = occurrences.select(
        *alias_columns(a=col("chosen")[0], b=col("chosen")[1])
    ).distinct()
    directed_pairs = symmetrize_edges(candidates, "a", "b").toDF("art_id", "next")
    matches = _filter_candidates_in_basket(
        lookup_join(directed_pairs, suffix_items, "art_id", "inner"), baskets.oversized
    )
    suffix_occurrences = matches.select(
        *_occurrence_columns(sort_array(array("art_id", "next")))
    ).distinct()
    return union_by_name([occurrences, suffix_occurrences])


def _generate_tiled_pairs(items: DataFrame, max_regular_size: int) -> DataFrame:
    """Generate item pairs with a tiled self-join that spreads each basket across tasks."""
    num_tiles = ceil(sqrt(col("basket.size") / max_regular_size))
    tile_id = pmod(xxhash64("art_id"), num_tiles)
    all_tile_ids = sequence(lit(0), num_tiles - 1)
    tiled = items.select("basket", "art_id", tile_id, explode(all_tile_ids))
    return (
        tiled.toDF("basket", "a", "tile_a", "tile_b")
        .join(
            tiled.toDF("basket", "b", "tile_b", "tile_a"),
            ["basket", "tile_a", "tile_b"],
        )
        .filter(col("a") < col("b"))
        .select(*_occurrence_columns(array("a", "b")))
    )


def _with_following_products(
    occurrences: DataFrame, regular_baskets: DataFrame
) -> DataFrame:
    """Return regular-basket occurrences with the ``products`` that sort after their last item."""
    following_products = F.filter(
        "products", lambda product: product > element_at("chosen", -1)
    )
    joined = lookup_join(
        occurrences, regular_baskets.drop("baskets"), "assortment", "inner"
    )
    return joined.withColumn("products", following_products)


def _extend_regular_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each regular-basket occurrence with each subsequent product in its basket."""
    return occurrences.select(
        "*", posexplode("products").alias("index", "next")
    ).select(
        concat("chosen", array("next")).alias("chosen"),
        F.slice("products", col("index") + 2, size("products")).alias("products"),
        "baskets",
        "assortment",
    )


def _extend_oversized_itemsets(
    occurrences: DataFrame, frequent_itemsets: DataFrame, items: DataFrame
) -> DataFrame:
    """Extend each occurrence in an oversized basket by one product.

    The product must be in the basket and form a frequent itemset with all but the first of the
    current items. Each occurrence is joined to the smaller of those two candidate lists.
    """
    overlap_size = size("chosen") - 1
    last_item = element_at("chosen", -1)
    extensions = frequent_itemsets.select(
        *alias_columns(overlap=F.slice("chosen", 1, overlap_size), next=last_item)
    )
    extendable = lookup_join(
        filter_not_null(occurrences, "basket").withColumn(
            "overlap", F.slice("chosen", 2, overlap_size)
        ),
        extensions.groupBy("overlap").count(),
        "overlap",
        "inner",
    )
    has_fewer_extensions = col("count") < col("basket.size")
    extension_candidates = lookup_join(
        extendable.filter(has_fewer_extensions), extensions, "overlap", "inner"
    )
    basket_candidates = lookup_join(
        extendable.filter(~has_fewer_extensions),
        items.toDF("basket", "next"),
        "basket",
        "inner",
    )
    extended = union_by_name(
        [
            _filter_candidates_in_basket(extension_candidates, items),
            basket_candidates.filter(col("next") > last_item),
        ]
    )
    return extended.select(*_occurrence_columns(concat("chosen", array("next"))))


def _filter_candidates_in_basket(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Keep candidates whose ``basket`` contains the product ``next``."""
    return lookup_join(
        candidates, items.toDF("basket", "next"), ["basket", "next"], "left_semi"
    )


def _occurrence_columns(itemset: Column) -> list[Column]:
    return alias_columns(chosen=itemset, basket=col("basket"), baskets=lit(1))
