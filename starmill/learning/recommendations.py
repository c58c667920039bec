"""Product recommendations using collaborative filtering on purchase history."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.learning.training import TRAINING_END, is_before
from starmill.operators.dedup import top_per_group
from starmill.operators.frames import create_empty_df
from starmill.operators.joins import lookup_join
from starmill.operators.kernels import (
    ITEM_SPAN,
    NORM_TOLERANCE_FACTOR,
    RANK_KEY_SENTINEL,
    top_rank_keys,
)
from starmill.operators.running import running_totals
from starmill.plans.marketplace import PURCHASED, Marketplace
from starmill.storage.scratch import materialize, materialize_if_nonempty

COLUMNS = {"customer_unique_id": "string", "rank_no": "int", "product_id": "string"}

ALS_RANK = 64

# Confidence weight of a purchase relative to no purchase (Hu, Koren and Volinsky, 2008).
ALS_ALPHA = 40

# ALS initialization depends on the number of blocks, so derive it from the data size rather than the cluster size.
MIN_ALS_BLOCKS = 4
PURCHASES_PER_ALS_BLOCK = 2**19

# Checkpointing lets ALS clean up shuffle files from earlier iterations. It does not affect the factors.
ITERATIONS_PER_CHECKPOINT = 2

# A task scores about this many buyers against this many products at a time.
BUYERS_PER_TILE = 2048
PRODUCTS_PER_BLOCK = 2048

# Factors are shuffled in much larger batches: each cogroup pairs a salt bucket of buyers (``party``) with a shard of
# products (``shelf``), about 20 MB per side.
TILES_PER_PARTY = 32
BLOCKS_PER_SHELF = 32

# Quantize scores to millionths so that floating-point noise does not break ties between products.
SCORE_SCALE = 10**6

_FACTOR_NORM_SQL = (
    "sqrt(aggregate(factors, 0D, (total, x) -> total + double(x) * x)) AS length"
)
_CANDIDATE_SCHEMA = "user long, customer_unique_id string, product_id string, merit long, is_last boolean"


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    history_end: date = TRAINING_END,
    count: int = 10,
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products, considering only sales before ``history_end``.

    Implicit ALS learns buyer and product factors from all purchases without enumerating product pairs. Products are
    ranked by the dot product of their factors with the buyer's, with ties broken by popularity.
    """
    market = Marketplace(spark, data_dir)
    history = market.sales(
        market.buyer_orders.filter(is_before(PURCHASED, history_end))
    )
    purchases = materialize(
        history.select("customer_unique_id", "product_id").dropna().distinct(), "owned"
    )
    if purchases.isEmpty():
        return create_empty_df(spark, COLUMNS)
    buyers, products = fit_factors(purchases)
    candidates = _generate_candidates(buyers, products, count)
    return top_per_group(
        candidates, ["customer_unique_id"], [F.desc("merit")], count
    ).select(*COLUMNS)


def fit_factors(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The buyers and the products with their ``factors``, given distinct ``customer_unique_id`` and ``product_id``.

    A product's ``item`` is its place among the best sellers, and a buyer has the ``items`` that they own.
    """
    sales = purchases.groupBy("product_id").agg(F.count("*").alias("popularity"))
    increments = {"item": F.lit(1), "purchases": F.col("popularity")}
    products, totals = running_totals(
        sales, [F.desc("popularity"), "product_id"], increments
    )
    products = products.select("product_id", "item")
    baskets = lookup_join(purchases, products, "product_id", "inner").groupBy(
        "customer_unique_id"
    )
    baskets = baskets.agg(F.sort_array(F.collect_list("item")).alias("items"))
    buyers, _ = running_totals(baskets, ["customer_unique_id"], {"user": F.lit(1)})
    als = ALS(
        rank=ALS_RANK,
        implicitPrefs=True,
        alpha=ALS_ALPHA,
        seed=0,
        checkpointInterval=ITERATIONS_PER_CHECKPOINT,
    )
    als.setNumBlocks(MIN_ALS_BLOCKS + totals["purchases"] // PURCHASES_PER_ALS_BLOCK)
    model = als.fit(buyers.selectExpr("user", "explode(items) AS item", "1F AS rating"))
    return (
        materialize(
            buyers.join(model.userFactors.toDF("user", "factors"), "user"), "buyers"
        ),
        materialize(
            products.join(model.itemFactors.toDF("item", "factors"), "item"), "products"
        ),
    )


def _generate_candidates(
    buyers: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each buyer's top ``count`` products, with a rank key (``merit``) encoding score and item.

    Products are sharded by descending factor norm, and every buyer is scored against the first shard. A score is at
    most the product of the two norms, so later shards are pruned if they cannot beat the buyer's top-k threshold.
    """
    ranked, _ = running_totals(
        products.selectExpr("*", _FACTOR_NORM_SQL),
        [F.desc("length"), "item"],
        {"place": F.lit(1)},
    )
    shard_id = F.expr(f"(place - 1) div {PRODUCTS_PER_BLOCK * BLOCKS_PER_SHELF}")
    shards = materialize(ranked.withColumn("shelf", shard_id), "shelves")
    initial_probes = buyers.selectExpr(
        "*", "0L AS shelf", f"{RANK_KEY_SENTINEL}L AS bar"
    )
    candidates = materialize(
        _top_products_per_block(
            initial_probes, _compute_salt_counts(initial_probes), shards, count
        ),
        "offers",
    )
    thresholds = candidates.filter("is_last").selectExpr("user", "merit AS bar")
    buyer_bounds = buyers.selectExpr("user", _FACTOR_NORM_SQL).join(
        thresholds, "user", "left"
    )
    buyer_bounds = buyer_bounds.withColumn(
        "bar", F.coalesce("bar", F.lit(RANK_KEY_SENTINEL))
    )
    shard_bounds = shards.filter("shelf > 0").groupBy("shelf")
    shard_bounds = shard_bounds.agg(
        F.max("length").alias("longest"), F.min("item").alias("best_seller")
    )
    max_score_sql = (
        f"bigint(rint(length * longest * {SCORE_SCALE * NORM_TOLERANCE_FACTOR}D))"
    )
    can_improve = F.expr(f"{max_score_sql} * {ITEM_SPAN} - best_seller > bar")
    probes = materialize_if_nonempty(
        buyer_bounds.join(F.broadcast(shard_bounds), can_improve).select(
            "user", "shelf", "bar"
        ),
        "visits",
    )
    if probes is None:
        return candidates
    return candidates.union(
        _top_products_per_block(
            probes.join(buyers, "user"), _compute_salt_counts(probes), shards, count
        )
    )


def _compute_salt_counts(probes: DataFrame) -> DataFrame:
    """Return the number of salt buckets (``parties``) per shard, kept low while still using every core."""
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    num_tiles = F.ceil(F.count("*") / BUYERS_PER_TILE)
    num_salts = F.greatest(
        F.ceil(num_tiles / TILES_PER_PARTY),
        F.when(F.col("shelf") == 0, F.least(num_tiles, F.lit(parallelism))),
    )
    return F.broadcast(probes.groupBy("shelf").agg(num_salts.alias("parties")))


def _top_products_per_block(
    probes: DataFrame, salt_counts: DataFrame, shards: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` unpurchased products above the threshold (``bar``) for each (buyer, shard) pair.

    Each shard is replicated once per salt bucket. When a pair yields a full ``count`` candidates, ``is_last`` flags
    the lowest-ranked one.
    """
    tile_shape = (BUYERS_PER_TILE, PRODUCTS_PER_BLOCK)

    def select_top_k(buyers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("place")
        baskets = buyers["items"].combine_chunks()
        factor_cols = (buyers["factors"], products["factors"])
        user_factors, item_factors = (
            pc.list_flatten(col).to_numpy().reshape(len(col), -1) for col in factor_cols
        )
        items = products["item"].combine_chunks()
        thresholds = buyers["bar"].to_numpy()
        item_indices = pc.index_in(baskets.flatten(), items)
        purchased = (
            pc.list_parent_indices(baskets).filter(item_indices.is_valid()).to_numpy(),
            item_indices.drop_null().to_numpy(),
        )
        rank_keys = top_rank_keys(
            user_factors,
            item_factors,
            items.to_numpy(),
            purchased,
            thresholds,
            count,
            SCORE_SCALE,
            tile_shape,
        )
        rows, ranks = np.nonzero(rank_keys > thresholds[:, None])
        selected_keys = rank_keys[rows, ranks]
        candidates = {
            name: buyers[name].take(rows) for name in ("user", "customer_unique_id")
        }
        candidates["product_id"] = products["product_id"].take(
            pc.index_in(-selected_keys % ITEM_SPAN, items)
        )
        return pa.table({**candidates, "merit": selected_keys, "is_last": ranks == 0})

    salted_probes = probes.join(salt_counts, "shelf").selectExpr(
        "shelf",
        "pmod(xxhash64(user), parties) AS party",
        "user",
        "customer_unique_id",
        "items",
        "factors",
        "bar",
    )
    replicated_shards = shards.join(salt_counts, "shelf").selectExpr(
        "shelf AS of_shelf",
        "explode(sequence(0L, parties - 1)) AS for_party",
        "place",
        "product_id",
        "item",
        "factors",
    )
    cogrouped = salted_probes.groupBy("shelf", "party").cogroup(
        replicated_shards.groupBy("of_shelf", "for_party")
    )
    return cogrouped.applyInArrow(select_top_k, _CANDIDATE_SCHEMA)
