"""Predict each customer's probability of a repeat purchase."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_diff,
    exp,
    lit,
    log1p,
    some,
    struct,
    when,
)

from tillhouse.analytics.sales import filter_dated_orders
from tillhouse.storage.scratch import materialize

_RECENT_DAYS = (90, 365)


def repeat_purchase_scores(
    customers: DataFrame, orders: DataFrame, as_of: date, months: int = 3
) -> DataFrame:
    """Score the probability of another order within ``months`` for known customers who ordered before ``as_of``.

    A logistic regression is trained on the preceding period, with features as of ``months`` earlier and labels
    from the orders that followed. Orders on or after ``as_of`` are used only to populate ``ordered_again``.
    """
    scoring_cutoff = lit(as_of)
    training_cutoff = add_months(scoring_cutoff, -months)
    snapshots = materialize(
        filter_dated_orders(orders)
        .groupBy("customer_id")
        .agg(
            _aggregate_features_and_label(training_cutoff, scoring_cutoff).alias(
                "then"
            ),
            _aggregate_features_and_label(
                scoring_cutoff, add_months(scoring_cutoff, months)
            ).alias("now"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    training_df, scoring_df = (
        snapshots.select("customer_id", f"{period}.*").filter(col("past_orders") > 0)
        for period in ("then", "now")
    )
    return scoring_df.select(
        "customer_id",
        "past_orders",
        "ordered_again",
        _fit_probability_model(training_df).alias("score"),
    )


def _aggregate_features_and_label(cutoff: Column, horizon: Column) -> Column:
    """Aggregate features from orders before ``cutoff``, labelled by whether any order is in ``[cutoff, horizon)``."""
    order_date = col("order_date")
    age_days = when(order_date < cutoff, date_diff(cutoff, order_date))
    order_counts = [
        count(age_days),
        *(count_if(age_days <= days) for days in _RECENT_DAYS),
    ]
    features = [
        *map(log1p, [*order_counts, F.min(age_days), F.max(age_days)]),
        F.min(age_days) / 365,
    ]
    return struct(
        count(age_days).alias("past_orders"),
        array(*features).alias("features"),
        some((order_date >= cutoff) & (order_date < horizon)).alias("ordered_again"),
    )


def _fit_probability_model(examples: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if there is only one class."""
    total, positives = examples.agg(count("*"), count_if("ordered_again")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    training_df = examples.select(
        array_to_vector(col("features")).alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01).fit(training_df)
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return F.round(1 / (1 + exp(-(sum(terms) + model.intercept))), 6)
