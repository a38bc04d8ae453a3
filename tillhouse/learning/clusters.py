"""Customer groups learned from how often, how much and how recently customers order."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    date_diff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from tillhouse.analytics.sales import filter_dated_orders
from tillhouse.functions import money
from tillhouse.storage.scratch import materialize

_POINTS_PER_PARTITION = 200_000
# Training ends once no centre moves by this many standard deviations.
_TOLERANCE = 1e-3


def customer_clusters(
    customers: DataFrame, orders: DataFrame, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign every known customer with a dated order to one of ``clusters`` k-means groups.

    Groups are numbered from 0 by rising spend. Reruns give the same groups, on any cluster.
    """
    totals = materialize(
        filter_dated_orders(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            money.sum_or_zero("order_total").alias("total_purchase_amount"),
            F.max("order_date").alias("last_date"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    # Standardising removes any offset, so the negated day number stands for the recency.
    features = [
        log1p("total_orders"),
        log1p(greatest("total_purchase_amount", lit(0))),
        -unix_date("last_date"),
    ]
    # The last digits of a distributed sum depend on the order of its terms, so they are cut off.
    moments = (
        array(*(F.round(moment(feature), 8) for feature in features))
        for moment in (avg, stddev_pop)
    )
    latest_date, means, deviations = totals.agg(F.max("last_date"), *moments).first()
    if any(deviations):
        point = [_standardise(*feature) for feature in zip(features, means, deviations)]
        cluster = _nearest_centre(point, _fit_centres(totals, point, clusters, seed))
    else:
        cluster = lit(0)
    recency = date_diff(lit(latest_date), "last_date")
    return totals.withColumns({"recency_days": recency, "cluster": cluster}).drop(
        "last_date"
    )


def _standardise(feature: Column, mean: float, deviation: float) -> Column:
    return (feature - mean) / deviation if deviation else lit(0.0)


def _fit_centres(
    totals: DataFrame, point: list[Column], clusters: int, seed: int
) -> list[list[float]]:
    """Run k-means on the distinct points, weighted by their customers. A few points are their own centres.

    The layout of the points depends on them alone, which makes the random start repeatable.
    """
    points = materialize(totals.groupBy(array(*point).alias("point")).count())
    if (size := points.count()) <= clusters:
        centres = [row.point for row in points.collect()]
    else:
        laid_out = points.repartition(
            math.ceil(size / _POINTS_PER_PARTITION), "point"
        ).sortWithinPartitions("point")
        k_means = KMeans(
            k=clusters,
            seed=seed,
            weightCol="count",
            maxIter=100,
            tol=_TOLERANCE,
            initSteps=clusters,
        )
        model = k_means.fit(
            laid_out.withColumn("features", array_to_vector(col("point")))
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
    return sorted(centres, key=lambda centre: (centre[1], centre))


def _nearest_centre(point: list[Column], centres: list[list[float]]) -> Column:
    distances = array(
        *(
            sum((ours - theirs) ** 2 for ours, theirs in zip(point, centre))
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
