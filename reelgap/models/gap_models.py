"""Predict the size and sign of a film's gap from its decade, origin, genres, runtime and age rating.

Both models have one coefficient per category and use the same L2 penalty, regardless of the number of titles or
categories. They are fitted with Newton's method: Spark aggregates the gradient and Hessian terms for each pair of
co-occurring categories, and only those aggregates are collected to the driver.
"""

import json
import zlib
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    exp,
    explode,
    from_json,
    lit,
    sort_array,
    sqrt,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
)

from reelgap.functions.bands import runtime_bin
from reelgap.functions.numeric import sum_or_zero
from reelgap.functions.text import distinct_genres
from reelgap.operators.ranking import compute_value_positions
from reelgap.operators.reshape import alias_columns
from reelgap.sources.scratch import materialize

# Ridge penalty, in units of titles. Shrinks rare categories and keeps the system solvable with collinear indicators.
L2_PENALTY = 1.0
INTERCEPT = "(intercept)"
TOLERANCE = 1e-7
MAX_ITERATIONS = 50


def build_gap_examples(
    gaps: DataFrame, titles: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build one example per title with its ``gap_z`` label, ``categories`` features and ``is_test`` flag.

    A missing attribute is encoded as its own category. Titles whose ID ends in 0 or 5 form the test set.
    """
    enriched = (
        gaps.where(col("gap_z").isNotNull())
        .join(titles.select("title_id", "origin"), "title_id")
        .join(metadata.select("title_id", "class_br"), "title_id", "left")
    )

    def encode_category(attribute: str, value: Column) -> Column:
        return concat_ws("=", lit(attribute), value.cast("string"))

    scalar_categories = [
        encode_category(name, col(name)) for name in ("decade", "origin", "class_br")
    ]
    genres = transform(
        distinct_genres("genres"), lambda genre: encode_category("genre", genre)
    )
    categories = concat(
        array(*scalar_categories, encode_category("runtime", runtime_bin())),
        when(array_size(genres) > 0, sort_array(genres)).otherwise(lit(["genre"])),
    )
    is_test = substring("title_id", -1, 1).isin("0", "5")
    return enriched.select(
        "title_id", is_test.alias("is_test"), "gap_z", categories.alias("categories")
    )


def predict_gap(examples: DataFrame) -> DataFrame:
    """Fit a ridge regression on the training set and predict the gap for every example."""
    grouped = examples.where(~col("is_test")).groupBy("categories")
    train_df = grouped.agg(avg("gap_z").alias("label"), count("*").alias("weight"))
    predictions = _fit_and_predict(train_df, examples, logistic=False)
    return predictions.select(
        "title_id", "is_test", "gap_z", col("prediction").alias("predicted_gap")
    )


def predict_gap_sign(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training set and predict each example's probability of a positive gap."""
    label = col("gap_z") > 0
    probability = col("prediction")
    grouped = examples.where(~col("is_test")).groupBy(
        "categories", label.cast("double").alias("label")
    )
    predictions = _fit_and_predict(
        grouped.agg(count("*").alias("weight")), examples, logistic=True
    )
    output_cols = {
        "label": label,
        "probability": probability,
        "predicted": probability >= 0.5,
    }
    return predictions.select("title_id", "is_test", *alias_columns(output_cols))


def _fit_and_predict(
    train_df: DataFrame, examples: DataFrame, logistic: bool
) -> DataFrame:
    """Fit on ``train_df`` and add ``prediction``, the expected label, to ``examples``.

    In ``train_df``, titles with identical features are pre-aggregated into weighted rows.
    """
    train_df = materialize(train_df, "training")
    features = array_append("categories", INTERCEPT)
    weight = col("weight")
    fitted = col("prediction")
    hessian_term = weight * fitted * (1 - fitted) if logistic else weight

    coefficients: dict[str, float] = {}
    for _ in range(MAX_ITERATIONS):
        pair_sums = (
            train_df.withColumn("prediction", _prediction(coefficients, logistic))
            .withColumn("row", explode(features))
            .withColumn("column", explode(features))
            .groupBy("row", "column")
            .agg(
                F.sum(hessian_term).alias("curvature"),
                F.sum(weight * (col("label") - fitted)).alias("residual"),
            )
            .toArrow()
            .to_pandas()
        )
        feature_names, row_idx = np.unique(pair_sums["row"], return_inverse=True)
        col_idx = np.searchsorted(feature_names, pair_sums["column"])
        current_coefs = np.array(
            [coefficients.get(name, 0.0) for name in feature_names]
        )
        gradient = (
            np.bincount(row_idx, pair_sums["residual"] * (row_idx == col_idx))
            - L2_PENALTY * current_coefs
        )
        step = _solve_newton_step(
            row_idx, col_idx, pair_sums["curvature"].to_numpy(), gradient
        )
        coefficients = dict(zip(feature_names, (current_coefs + step).tolist()))
        if np.abs(step).max(initial=0) < TOLERANCE:
            return examples.withColumn(
                "prediction", _prediction(coefficients, logistic)
            )
    raise ArithmeticError(f"The coefficients did not settle in {MAX_ITERATIONS} steps")


def _prediction(coefficients: Mapping[str, float], logistic: bool) -> Column:
    """Return the expected label for a row's ``categories``. Categories unseen in training contribute zero."""
    # Spark map lookups are linear scans, so hash the coefficients into many small buckets.
    buckets = [{} for _ in range(len(coefficients) + 1)]
    for name, coefficient in coefficients.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = coefficient
    lookup = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")

    def add_coefficient(acc: Column, name: Column) -> Column:
        bucket = lookup[(crc32(name) % len(buckets)).cast("int")]
        return acc + coalesce(try_element_at(bucket, name), lit(0.0))

    linear_predictor = aggregate(
        array_append("categories", INTERCEPT), lit(0.0), add_coefficient
    )
    return 1 / (1 + exp(-linear_predictor)) if logistic else linear_predictor


def _solve_newton_step(
    row_idx: np.ndarray, col_idx: np.ndarray, hessian: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with Jacobi-preconditioned conjugate gradients on the sparse, regularized Hessian."""
    diagonal = np.bincount(row_idx, hessian * (row_idx == col_idx)) + L2_PENALTY
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    initial_norm = norm = residual @ direction
    while norm > 1e-26 * initial_norm:
        product = (
            np.bincount(row_idx, hessian * direction[col_idx]) + L2_PENALTY * direction
        )
        step_size = norm / (direction @ product)
        step = step + step_size * direction
        residual = residual - step_size * product
        previous_norm = norm
        norm = residual @ (residual / diagonal)
        direction = residual / diagonal + direction * (norm / previous_norm)
    return step


def evaluate_regression(predictions: DataFrame) -> DataFrame:
    """Compute the test RMSE of the model and of a baseline that always predicts the training mean."""
    training_mean = predictions.where(~col("is_test")).agg(avg("gap_z")).scalar()
    test_df = predictions.where(col("is_test")).withColumn(
        "training_mean", training_mean
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("gap_z"), 2)))

    return test_df.agg(
        count("*").alias("n_test"),
        rmse("predicted_gap").alias("rmse"),
        rmse("training_mean").alias("rmse_of_mean"),
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy and exact ROC AUC, using the rank sum of the positives (Mann-Whitney U)."""
    test_df = predictions.where(col("is_test"))
    # Titles with identical features have the same probability, so aggregate them before the join.
    counts = test_df.groupBy("probability").agg(
        count_if("label").alias("n_positive"),
        count_if(col("label") == col("predicted")).alias("n_right"),
    )
    ranked = counts.join(
        compute_value_positions(test_df, [], "probability"), "probability"
    )
    n_test = sum_or_zero("n_equal")
    n_positive = F.sum("n_positive").cast("double")
    n_negative = n_test - n_positive
    rank_sum = F.sum(col("n_positive") * (col("n_below") + (col("n_equal") + 1) / 2))
    return ranked.agg(
        n_test.alias("n_test"),
        try_divide(F.sum("n_right"), n_test).alias("accuracy"),
        try_divide(
            rank_sum - n_positive * (n_positive + 1) / 2, n_positive * n_negative
        ).alias("roc_area"),
    )
