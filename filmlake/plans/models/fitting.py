"""Helpers for fitting linear models on data with nullable features.

Inputs must have a boolean ``training`` column and a numeric ``label`` column. Models are fitted on
the training rows, and predictions are returned only for the remaining rows.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from filmlake.operators.joins import salted_lookup

# Light L2 regularization keeps the fit stable when features are collinear.
_L2_REG_PARAM = 0.001
# Target encoding shrinks a category toward the global mean unless it has many more rows than this.
_SMOOTHING_WEIGHT = 5

# The three external scores are roughly standardized, and the quality score is the mean of the non-null
# ones. The models fit their own weights; scaling only allows imputing a missing score from the others.
_STANDARDIZED_SCORES = (
    "(imdb - 6.5) / 1.0",
    "(rotten_tomatoes - 60) / 25",
    "(metacritic - 57) / 17",
)
QUALITY_SCORE_EXPR = "try_divide({}, {})".format(
    " + ".join(f"coalesce({score}, 0)" for score in _STANDARDIZED_SCORES),
    " + ".join(f"if({score} IS NULL, 0, 1)" for score in _STANDARDIZED_SCORES),
)
SCORE_FEATURES = tuple(
    f"coalesce({score}, {QUALITY_SCORE_EXPR})" for score in _STANDARDIZED_SCORES
)


def with_target_encoding(
    df: DataFrame, category_col: str, output_col: str
) -> DataFrame:
    """Add each category's mean training label minus the global mean, smoothed for small categories.

    This encodes a categorical column of any cardinality as a single numeric feature.
    """
    training_set = df.filter("training")
    global_mean = training_set.agg(avg("label")).first()[0] or 0.0
    encoding = F.sum(col("label") - global_mean) / (count("*") + _SMOOTHING_WEIGHT)
    return salted_lookup(
        df,
        training_set.groupBy(category_col).agg(encoding.alias(output_col)),
        category_col,
    ).fillna({output_col: 0.0})


def fit_predict_linear(
    df: DataFrame, features: Sequence[str], fallback: float
) -> DataFrame:
    """Fit a linear regression on SQL feature expressions and add a ``prediction`` column.

    Predicts ``fallback`` if there is no training data.
    """
    training_set, inference_set, label_stats = _prepare_features(df, features)
    if label_stats.low == label_stats.high:
        return inference_set.withColumn(
            "prediction", lit(fallback if label_stats.low is None else label_stats.low)
        )
    return (
        LinearRegression(solver="normal", regParam=_L2_REG_PARAM)
        .fit(training_set)
        .transform(inference_set)
    )


def fit_predict_logistic(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a binary logistic regression and add the positive-class probability as ``chance``.

    Predicts 0.5 if there is no training data.
    """
    training_set, inference_set, label_stats = _prepare_features(df, features)
    if label_stats.low == label_stats.high:
        return inference_set.withColumn(
            "chance", lit(0.5 if label_stats.low is None else label_stats.low)
        )
    model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4).fit(training_set)
    return model.transform(inference_set).withColumn(
        "chance", vector_to_array(col("probability"))[1]
    )


def _prepare_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, DataFrame, Row]:
    """Assemble the ``features`` vector and return the training set, inference set and label statistics.

    Nulls are imputed with the training mean. Values are clipped to the training range so that
    a data entry error cannot produce an extreme prediction.
    """
    feature_exprs = [f"double({feature})" for feature in features]
    stats_exprs = (
        f"struct(min({x}) AS low, avg({x}) AS mean, max({x}) AS high)"
        for x in (*feature_exprs, "double(label)")
    )
    *feature_stats, label_stats = df.filter("training").selectExpr(*stats_exprs).first()
    imputed_exprs = [
        f"least(greatest(coalesce({expr}, {stats.mean!r}D), {stats.low!r}D), {stats.high!r}D)"
        for expr, stats in zip(feature_exprs, feature_stats)
        if stats.low != stats.high
    ]
    df = df.withColumn(
        "features",
        array_to_vector(F.expr(f"array({', '.join(imputed_exprs) or '0D'})")),
    )
    return (
        df.filter("training").select("features", "label"),
        df.filter("NOT training"),
        label_stats,
    )
