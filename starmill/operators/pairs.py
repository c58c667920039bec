"""Find item pairs that co-occur more than once, without enumerating every pair in every basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.storage.scratch import materialize

ITEMS_PER_BLOCK = 256


def find_cooccurring_pairs(
    basket_items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return every item pair that shares at least two baskets, given distinct ``basket`` and ``item`` rows.

    The output has ``item_a`` < ``item_b``, the ``shared`` basket count, and the per-item basket counts ``baskets_a``
    and ``baskets_b``. The input is scanned several times, so it should be materialized.

    Uses prefix filtering, as in set-similarity joins. The smaller of two shared baskets cannot be the largest basket of
    either item. Each item's largest basket is therefore excluded from candidate generation and only checked when
    verifying candidates. No pair is missed, and an oversized basket generates candidates only among items that also
    appear in an even larger one.
    """
    with_size_df = lookup_join(
        basket_items,
        basket_items.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
        "inner",
    )
    largest_basket = F.max(F.struct("size", "basket")).alias("largest")
    item_stats = with_size_df.groupBy("item").agg(
        F.count("*").alias("baskets"), largest_basket
    )
    prefix_df = lookup_join(
        with_size_df.filter("size > 1"), item_stats, "item", "inner"
    ).filter("basket != largest.basket")
    candidates = (
        _generate_basket_pairs(materialize(prefix_df, "baskets"), items_per_block)
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b", "unsearched")
        .agg(F.count("*").alias("shared"))
    )
    checked_df = lookup_join(
        candidates.select("*", "unsearched.*"),
        basket_items.withColumn("found", F.lit(1)),
        ["basket", "item"],
    )
    shared_count = F.col("shared") + F.coalesce("found", F.lit(0))
    return checked_df.select(
        "item_a", "item_b", shared_count.alias("shared"), "baskets_a", "baskets_b"
    ).filter("shared >= 2")


def _generate_basket_pairs(prefix_df: DataFrame, items_per_block: int) -> DataFrame:
    """Return one row per candidate pair per basket, splitting large baskets into blocks to spread them across tasks.

    Only one excluded basket can contain both items: the smaller of their two largest baskets. ``unsearched`` holds that
    basket and the other item, whose membership still has to be checked.
    """
    num_blocks = F.ceil(F.col("size") / items_per_block)
    a = prefix_df.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks)).alias("a")
    b = prefix_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).alias("b")
    verification_key = F.when(
        F.expr("a.largest < b.largest"), F.struct("a.largest.basket", "b.item")
    ).otherwise(F.struct("b.largest.basket", "a.item"))
    # Force a sort-merge join: a broadcast join would generate all pairs of a large basket in the task that reads it.
    return (
        a.join(b.hint("merge"), ["basket", "block"])
        .filter("a.item < b.item")
        .select(
            *(
                F.col(f"{side}.{column}").alias(f"{column}_{side}")
                for column in ("item", "baskets")
                for side in "ab"
            ),
            verification_key.alias("unsearched"),
        )
    )
