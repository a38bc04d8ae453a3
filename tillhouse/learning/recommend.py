"""Recommend products to each customer based on what similar customers buy."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, udf

from tillhouse.analytics.sales import filter_dated_orders
from tillhouse.entities import ITEMS
from tillhouse.functions.rows import union_all
from tillhouse.operators import windows
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.newest import RANK_COLUMN, get_top_n_per_key
from tillhouse.operators.skew import materialize_if_large
from tillhouse.operators.windows import with_window
from tillhouse.plans.parents import with_customer, with_order
from tillhouse.storage.scratch import materialize

# These limit the model size (the cluster centroids) to a few megabytes.
_DIMENSIONS = 256
_MAX_CLUSTERS = 1024
_CUSTOMERS_PER_PARTITION = 20_000
# Smoothing prior for small clusters: purchase rates assume this many extra members with no purchases.
_PRIOR_MEMBERS = 5
# Weight of a product's global purchase rate relative to its purchase rate within a cluster.
_GLOBAL_POPULARITY_WEIGHT = 0.5
_RANKS_PER_CHUNK = 1000


def recommend(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 5,
) -> DataFrame:
    """Rank the ``top_k`` products each customer has not bought, using only purchases before ``cutoff``.

    Customers are clustered by their full purchase history. Each cluster (the ``taste`` column) has a ranking of
    the products its members buy, and a null ``taste`` denotes the global ranking. A product's score is its highest
    adjusted purchase rate across the rankings that apply to the customer.

    There is no customer-product or product-product cross join. For a customer who has bought n products, the
    best candidates in a ranking are always within its first n + ``top_k`` positions. Scoring is therefore
    exact, and its cost scales only with the number of purchases.
    """
    purchases = materialize(
        _count_purchases(items, orders, customers, products, cutoff)
    )
    rank_depths = purchases.groupBy("customer_id").agg(
        (count("*") + top_k).alias("depth")
    )
    buyer_counts = purchases.groupBy("product_sku").agg(count("*").alias("buyers"))
    customer_count = rank_depths.count()
    popularity = buyer_counts.withColumn(
        "share", try_divide("buyers", lit(customer_count))
    )
    clusters = materialize(
        _cluster_customers(
            _build_purchase_vectors(purchases, popularity), customer_count
        )
    )

    lookups = union_all([clusters.join(rank_depths, "customer_id"), rank_depths])
    rankings = _rank_products_by_cluster(purchases, clusters, popularity)
    candidates = adaptive_join(
        _explode_ranks(lookups), rankings, ["taste", "place"], "inner", nulls_match=True
    )
    scored = (
        union_all([candidates, purchases])
        .groupBy("customer_id", "product_sku")
        .agg(F.max("score").alias("score"), F.max("units").alias("units"))
        .filter("units IS NULL")
    )
    top_products = get_top_n_per_key(
        scored, ["customer_id"], ["score", "product_sku"], top_k
    )
    return top_products.selectExpr(
        "customer_id", f"{RANK_COLUMN} AS position", "product_sku"
    )


def _count_purchases(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Count units bought before ``cutoff`` per customer and product, excluding unknown customers and products."""
    past_orders = (
        filter_dated_orders(orders)
        .filter(col("order_date") < cutoff)
        .select("order_id", "customer_id")
    )
    order_items = with_order(
        items.select(*ITEMS.columns), with_customer(past_orders, customers, "left_semi")
    )
    unit_counts = order_items.groupBy("customer_id", "product_sku").agg(
        count("*").alias("units")
    )
    return adaptive_join(unit_counts, products, "product_sku", "left_semi")


def _build_purchase_vectors(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Hash each customer's purchases into an L2-normalised ``features`` vector.

    A product's weight grows with the units bought and is highest for moderately popular products. Weights
    are integers so that their sums do not depend on aggregation order. The vectors are sparse so that the
    cost of computing a distance to a centroid scales with purchases rather than dimensions.
    """
    weights = adaptive_join(purchases, popularity, "product_sku", "inner").selectExpr(
        "customer_id",
        f"int(pmod(xxhash64(product_sku), {_DIMENSIONS})) AS dimension",
        "1 + floor(1000 * sqrt(units) * -ln(share) * log1p(buyers)) AS weight",
    )
    dimension_weights = weights.groupBy("customer_id", "dimension").agg(
        F.sum("weight").alias("weight")
    )
    weight_maps = dimension_weights.groupBy("customer_id").agg(
        expr("map_from_entries(collect_list(struct(dimension, weight))) AS weights"),
        expr("sqrt(sum(CAST(weight AS decimal(18)) * weight)) AS length"),
    )
    normalised = expr("transform_values(weights, (_, weight) -> weight / length)")
    to_vector = udf(Vectors.sparse, VectorUDT(), useArrow=False)
    return weight_maps.select(
        "customer_id", to_vector(lit(_DIMENSIONS), normalised).alias("features")
    )


def _cluster_customers(vectors: DataFrame, customer_count: int) -> DataFrame:
    """Assign each customer to one fine and one coarse k-means cluster.

    Partitioning and row order depend only on the data, so results are reproducible. The coarse cluster still
    provides candidates when all members of a fine cluster have bought the same products.
    """
    vectors, fine_k = materialize(vectors), min(
        math.isqrt(customer_count), _MAX_CLUSTERS
    )
    fine_k = vectors.select("features").distinct().limit(fine_k).count()
    if fine_k < 2:
        return vectors.selectExpr("customer_id", "0 AS taste")
    partitioned = vectors.repartition(
        math.ceil(customer_count / _CUSTOMERS_PER_PARTITION), "customer_id"
    )

    def fit_predict(k: int, id_offset: int, features: Column) -> DataFrame:
        training_df = partitioned.sortWithinPartitions("customer_id").withColumn(
            "features", features
        )
        model = KMeans(k=k, seed=1, maxIter=15, initSteps=3).fit(training_df)
        predictions = model.transform(vectors.withColumn("features", features))
        return predictions.selectExpr(
            "customer_id", f"prediction + {id_offset} AS taste"
        )

    # A customer sharing no product with any coarse centroid is equidistant from all, so rounding breaks the tie.
    # Sparse vectors round differently and would reassign such customers, for little gain with at most 32 centroids.
    dense = array_to_vector(vector_to_array("features"))
    return fit_predict(fine_k, 0, col("features")).union(
        fit_predict(math.ceil(math.sqrt(fine_k)), fine_k, dense)
    )


def _rank_products_by_cluster(
    purchases: DataFrame, clusters: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank products within each cluster by purchase rate minus one standard error, and globally by purchase rate."""
    cluster_sizes = clusters.groupBy("taste").agg(count("*").alias("members"))
    buyer_counts = (
        adaptive_join(purchases, clusters, "customer_id", "inner")
        .groupBy("taste", "product_sku")
        .count()
    )
    cluster_scores = adaptive_join(
        buyer_counts.filter("count > 1"), cluster_sizes, "taste", "inner"
    ).selectExpr(
        "taste",
        "product_sku",
        f"(count - sqrt(count)) / (members + {_PRIOR_MEMBERS}) AS score",
    )
    global_scores = popularity.selectExpr(
        "product_sku", f"share * {_GLOBAL_POPULARITY_WEIGHT} AS score"
    )
    return with_window(
        materialize_if_large(union_all([cluster_scores, global_scores])),
        {"place": windows.position()},
        group=["taste"],
        order=["-score"],
        key=["taste", "product_sku"],
    )


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into ``place`` values 1 to ``depth``, in chunks so that large depths spread across tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(1, depth, {_RANKS_PER_CHUNK})) AS start"
    )
    rank_expr = f"explode(sequence(start, least(start + {_RANKS_PER_CHUNK - 1}, depth))) AS place"
    return chunks.repartition(*chunks.columns).selectExpr(
        "* EXCEPT (start, depth)", rank_expr
    )
