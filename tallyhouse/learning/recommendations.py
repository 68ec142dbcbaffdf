"""Next-purchase product recommendations.

A customer's latest order provides three signals: its anchor product, that product's category, and a global
bestseller signal shared by all customers. For each signal, the model stores a ranked list of the products bought in
the next order (for the global signal, the bestsellers). A candidate gets its highest score across the signals.

Each purchase is paired only with the preceding order, so training is linear in the number of purchases even for very
active customers. Scores are lower confidence bounds on purchase probability, so a chance co-occurrence never
displaces a bestseller.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL, is_sale
from tallyhouse.functions.times import time_literal
from tallyhouse.operators.joins import lookup_join, filter_by_keys
from tallyhouse.operators.windows import Lag, RowNumber, with_window_measures
from tallyhouse.plans.star import Star
from tallyhouse.plans.views import filter_dated, orders_with_known_buyer
from tallyhouse.plans.warehouse import open_star
from tallyhouse.sources.scratch import materialize, scratch_path
from tallyhouse.sources.stored import StoredTable

SIGNAL_COLS = ["reason", "cue"]
BESTSELLER = "bestseller"

# Number of standard errors between the observed count and its lower confidence bound.
STANDARD_ERRORS = 3

# Maximum number of products per customer to collect into a single row.
FEW_PRODUCTS = 32


def get_purchased_products(star: Star) -> DataFrame:
    """Return one row per customer and purchased catalog product, with the first purchase time and highest price."""
    sales = (
        orders_with_known_buyer(star)
        .where(is_sale())
        .select("order_id", CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL)
    )
    items = lookup_join(star["stg_order_items"], sales, "order_id", "inner")
    # The join already partitions rows by product, so the aggregation needs no additional shuffle.
    catalog_items = lookup_join(
        items,
        star["dim_products"].select("product_id", "product_category"),
        "product_id",
        "inner",
    )
    grouped = catalog_items.groupBy(
        "product_id", CUSTOMER_UNIQUE_ID_COL, "product_category"
    )
    first_purchases = grouped.agg(
        F.min(PURCHASED_AT_COL).alias(PURCHASED_AT_COL), F.max("price").alias("price")
    )
    return first_purchases.select(
        "product_id",
        CUSTOMER_UNIQUE_ID_COL,
        PURCHASED_AT_COL,
        "price",
        "product_category",
    )


def fit_product_scores(purchases: DataFrame) -> DataFrame:
    """Score products per signal from ``get_purchased_products`` rows. ``place`` is the rank by descending ``score``."""
    orders = (
        filter_dated(purchases)
        .groupBy(CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL)
        .agg(_anchor_product().alias("main"))
    )
    orders_with_previous = with_window_measures(
        orders, [CUSTOMER_UNIQUE_ID_COL], [PURCHASED_AT_COL], before=Lag("main")
    )
    transitions = lookup_join(
        purchases,
        orders_with_previous,
        [CUSTOMER_UNIQUE_ID_COL, PURCHASED_AT_COL],
        "inner",
    )
    # Each order has one anchor product, so counting anchors gives the number of orders that followed a signal.
    is_anchor = F.col("product_id") == F.col("main.product_id")
    counts = materialize(
        _explode_signals(transitions, F.col("before.main"))
        .groupBy(*SIGNAL_COLS, "product_id")
        .agg(F.count("*").alias("buyers"), F.count_if(is_anchor).alias("as_main"))
    )
    orders_per_signal = counts.groupBy(*SIGNAL_COLS).agg(
        F.sum("as_main").alias("visits")
    )
    # The square root of a Poisson count has a standard error of about 0.5.
    lower_bound = F.greatest(F.sqrt("buyers") - STANDARD_ERRORS / 2, F.lit(0)) ** 2
    scored = lookup_join(counts, orders_per_signal, SIGNAL_COLS).select(
        *SIGNAL_COLS, "product_id", (lower_bound / F.col("visits")).alias("score")
    )
    candidates = scored.where((F.col("score") > 0) | (F.col("reason") == BESTSELLER))
    return with_window_measures(
        candidates, SIGNAL_COLS, [-F.col("score"), "product_id"], place=RowNumber()
    )


def recommend_top_n(
    purchases: DataFrame, product_scores: DataFrame, top: int
) -> DataFrame:
    """Return each customer's ``top`` highest-scoring products, excluding those already purchased.

    For a customer with n purchased products, the first ``top + n`` entries of any list contain at least ``top`` new
    products that outrank all later entries. Truncating the lists there therefore gives exact results.
    """
    heavy_customers = materialize(
        purchases.groupBy(CUSTOMER_UNIQUE_ID_COL)
        .count()
        .where(F.col("count") > FEW_PRODUCTS)
        .select(CUSTOMER_UNIQUE_ID_COL)
    )
    light_purchases, heavy_purchases = (
        lookup_join(purchases, heavy_customers, CUSTOMER_UNIQUE_ID_COL, how)
        for how in ("left_anti", "left_semi")
    )
    return _recommend_from_shared_lists(
        light_purchases, product_scores, top
    ).unionByName(_recommend_per_customer(heavy_purchases, product_scores, top))


def _recommend_from_shared_lists(
    purchases: DataFrame, product_scores: DataFrame, top: int
) -> DataFrame:
    """Recommend from one merged list per anchor product, since customers with the same anchor share all signals."""
    customers = materialize(
        purchases.groupBy(CUSTOMER_UNIQUE_ID_COL).agg(
            F.collect_list("product_id").alias("owned"), _anchor_product().alias("main")
        )
    )
    depth = F.size("owned") + top
    candidate_lists = _merge_candidate_lists(
        customers.groupBy("main").agg(F.max(depth).alias("depth")),
        product_scores,
        FEW_PRODUCTS + top,
    )
    unpurchased = F.filter(
        F.slice("entries", 1, depth),
        lambda entry: ~F.array_contains("owned", entry["product_id"]),
    )
    recommendations = lookup_join(customers, candidate_lists, "main").select(
        CUSTOMER_UNIQUE_ID_COL,
        F.posexplode(F.slice(unpurchased, 1, top)).alias("index", "entry"),
    )
    return recommendations.select(
        CUSTOMER_UNIQUE_ID_COL, (F.col("index") + 1).alias("suggestion_rank"), "entry.*"
    )


def _merge_candidate_lists(
    anchors: DataFrame, product_scores: DataFrame, max_rank: int
) -> DataFrame:
    """Return the top ``depth`` products per anchor as ``entries``, keeping each product's highest-scoring signal."""
    entry = F.struct("product_id", "score", "reason").alias("entry")
    candidates = F.col("found")
    entries_by_rank = F.sort_array(F.collect_list(F.struct("place", entry)))["entry"]
    top_per_signal = (
        product_scores.where(F.col("place") <= max_rank)
        .groupBy(*SIGNAL_COLS)
        .agg(entries_by_rank.alias("head"))
    )
    anchor_lists = lookup_join(
        _explode_signals(anchors, F.col("main")), top_per_signal, SIGNAL_COLS, "inner"
    )
    sorted_candidates = F.sort_array(
        F.flatten(F.collect_list(F.slice("head", 1, F.col("depth")))), asc=False
    )
    deduplicated = F.filter(
        candidates,
        lambda entry, i: ~entry["product_id"].eqNullSafe(
            F.get(candidates, i - 1)["product_id"]
        ),
    )
    ranked = F.sort_array(
        F.transform(
            deduplicated, lambda entry: F.struct(-entry["score"], entry.alias("entry"))
        )
    )["entry"]
    merged = anchor_lists.groupBy("main", "depth").agg(sorted_candidates.alias("found"))
    return merged.select("main", F.slice(ranked, 1, F.col("depth")).alias("entries"))


def _recommend_per_customer(
    purchases: DataFrame, product_scores: DataFrame, top: int
) -> DataFrame:
    """Recommend using one row per customer and candidate, which scales to purchase histories of any size.

    Ranked lists are joined in pages that double in size, so each customer needs only a few pages regardless of
    search depth.
    """
    customers = purchases.groupBy(CUSTOMER_UNIQUE_ID_COL).agg(
        (F.count("*") + top).alias("depth"), _anchor_product().alias("main")
    )
    pages = F.explode(F.sequence(F.lit(1), _rank_to_page("depth")))
    customer_pages = _explode_signals(customers, F.col("main")).withColumn(
        "page", pages
    )
    candidates = customer_pages.join(
        product_scores.withColumn("page", _rank_to_page("place")),
        [*SIGNAL_COLS, "page"],
    ).where("place <= depth")
    best_scores = candidates.groupBy(CUSTOMER_UNIQUE_ID_COL, "product_id").agg(
        F.max(F.struct("score", "reason")).alias("best")
    )
    unpurchased = best_scores.join(
        purchases, [CUSTOMER_UNIQUE_ID_COL, "product_id"], "left_anti"
    )
    rank = F.row_number().over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID_COL).orderBy(
            F.desc("best.score"), "product_id"
        )
    )
    ranked = unpurchased.select(
        CUSTOMER_UNIQUE_ID_COL, rank.alias("suggestion_rank"), "product_id", "best.*"
    )
    return ranked.where(F.col("suggestion_rank") <= top)


def hit_rates(
    purchases: DataFrame, cutoff: datetime, top: int = 10
) -> dict[str, float | None]:
    """Train on purchases before ``cutoff`` and return the share of returning customers who bought a recommendation.

    The result contains hit rates for the ``model`` and for a ``bestsellers`` baseline.
    """
    is_holdout = F.col(PURCHASED_AT_COL) >= time_literal(cutoff)
    train_df = purchases.where(~is_holdout)
    holdout_df = filter_by_keys(
        purchases.where(is_holdout), train_df, CUSTOMER_UNIQUE_ID_COL
    )
    product_scores = materialize(fit_product_scores(train_df))

    def compute_hit_rate(model: DataFrame) -> float | None:
        joined = holdout_df.join(
            recommend_top_n(
                filter_by_keys(train_df, holdout_df, CUSTOMER_UNIQUE_ID_COL), model, top
            ),
            [CUSTOMER_UNIQUE_ID_COL, "product_id"],
            "left",
        )
        hits = joined.groupBy(CUSTOMER_UNIQUE_ID_COL).agg(
            (F.count("score") > 0).cast("int").alias("hit")
        )
        return hits.agg(F.avg("hit")).first()[0]

    return {
        "model": compute_hit_rate(product_scores),
        "bestsellers": compute_hit_rate(
            product_scores.where(F.col("reason") == BESTSELLER)
        ),
    }


def product_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Train the model and return each customer's top recommendations with their score and signal type.

    The ranked lists are saved to ``model_dir`` for use by ``recommend_again``.
    """
    purchases = materialize(get_purchased_products(open_star(spark, data_dir)))
    model = StoredTable(spark, model_dir or scratch_path(spark, "model"))
    model.replace(fit_product_scores(purchases))
    return recommend_top_n(purchases, model.read(), top)


def recommend_again(
    spark: SparkSession, data_dir: str, model_dir: str, top: int = 10
) -> DataFrame:
    """Generate recommendations from current purchases with a saved model, without retraining."""
    purchases = materialize(get_purchased_products(open_star(spark, data_dir)))
    return recommend_top_n(purchases, StoredTable(spark, model_dir).read(), top)


def _anchor_product() -> Column:
    """Return an aggregate that selects the ID and category of the highest-priced product in the latest purchase."""
    return F.max(
        F.struct(PURCHASED_AT_COL, "price", "product_id", "product_category")
    ).dropFields(PURCHASED_AT_COL, "price")


def _explode_signals(rows: DataFrame, product: Column) -> DataFrame:
    """Explode each row into one row per non-null signal derived from the ``product`` struct."""
    signals = {
        "product": product["product_id"],
        "category": product["product_category"],
        BESTSELLER: F.lit(""),
    }
    return rows.unpivot(
        rows.columns,
        [signal.alias(signal_type) for signal_type, signal in signals.items()],
        *SIGNAL_COLS,
    ).dropna(subset="cue")


def _rank_to_page(place: str) -> Column:
    """Map a rank to its page number: rank 1 to page 1, ranks 2-3 to page 2, ranks 4-7 to page 3, and so on."""
    return F.length(F.bin(place))
