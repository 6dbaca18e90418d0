"""Logistic regression whose weights are stored as a table and applied as a native column expression."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from tallyroad.sources.schemas import create_small_dataframe
from tallyroad.sources.scratch import materialize_with_aggregate

WEIGHT_COLUMNS = {"feature": "string", "weight": "double"}
_INTERCEPT_FEATURE = "(intercept)"


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit one ``weight`` per ``feature``. If either class is missing, fit only an intercept for the base rate."""
    feature_array = array(*(col(name).cast("double") for name in feature_cols))
    training_data, (positive_count, negative_count) = materialize_with_aggregate(
        examples.select(
            feature_array.alias("features"),
            col(label_col).cast("double").alias("label"),
        ),
        array(count_if(col("label") == 1), count_if(col("label") == 0)),
    )
    if positive_count and negative_count:
        estimator = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4)
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector("features"))
        )
        weights = [
            (_INTERCEPT_FEATURE, model.intercept),
            *zip(feature_cols, model.coefficients.toArray().tolist()),
        ]
    else:
        weights = [
            (_INTERCEPT_FEATURE, math.log((positive_count + 1) / (negative_count + 1)))
        ]
    return create_small_dataframe(examples.sparkSession, weights, WEIGHT_COLUMNS)


def probability(weights: DataFrame) -> Column:
    """Build the predicted probability expression. Each feature in ``weights`` must exist as a column."""
    weight_by_feature = dict(weights.collect())
    if _INTERCEPT_FEATURE not in weight_by_feature:
        raise LookupError("the model has not been fitted in this store")
    log_odds = lit(weight_by_feature.pop(_INTERCEPT_FEATURE))
    for name in sorted(weight_by_feature):
        log_odds += col(name).cast("double") * weight_by_feature[name]
    return 1 / (1 + exp(-log_odds))
