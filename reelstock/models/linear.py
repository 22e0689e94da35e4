"""Linear models over hashed tokens.

Feature hashing fixes the model size in advance, so no vocabulary needs to be collected.
Training rows have a ``tokens`` array and a ``label``; rows to score only need ``tokens``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    concat_ws,
    count,
    lit,
    sequence,
    split,
    when,
    width_bucket,
)

from reelstock.workspace import materialize_with_metrics, temporary_tables

HASH_BUCKETS = 1 << 16
_TOKEN_SEPARATOR = "\x1f"
_THERMOMETER_LEVELS = 16
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4
# L2 regularization strength, expressed as a number of neutral pseudo-examples. Weights of rare
# tokens shrink strongly towards 0, while those of frequent tokens are barely affected.
_PRIOR_EXAMPLES = 5.0


def is_holdout(key: str) -> Column:
    """Return whether a row is in the 20% holdout set reserved for evaluation."""
    return col(key) % 5 == 0


def words(*columns: str) -> Column:
    """Tokenize the given text columns into a single array of lowercase words."""
    return array_remove(
        split(F.lower(concat_ws(" ", *columns)), r"[\s\p{Punct}]++"), ""
    )


def tag_tokens(tag: str, tokens: Column) -> Column:
    """Prefix a token or token array with ``tag`` to distinguish equal values across features.

    Null or empty input yields just the prefix, so a missing value is also a token.
    """
    prefix = f"{tag}="
    return split(
        concat(lit(prefix), concat_ws(_TOKEN_SEPARATOR + prefix, tokens)),
        _TOKEN_SEPARATOR,
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def thermometer_encode(tag: str, value: Column) -> Column:
    """Encode a roughly standardized value as one token per 0.5-wide bucket from 0 to ``value``.

    Similar values share most of their tokens, so the model learns a smooth curve.
    """
    bucket = width_bucket(
        value,
        lit(-_THERMOMETER_LEVELS / 4),
        lit(_THERMOMETER_LEVELS / 4),
        _THERMOMETER_LEVELS,
    )
    return tag_tokens(
        tag,
        sequence(lit(_THERMOMETER_LEVELS // 2).cast("long"), bucket).cast(
            "array<string>"
        ),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features``, a binary vector of each row's hashed ``tokens``."""
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return hasher.transform(df)


def _prepare_training_data(train_df: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the examples for iterative fitting; also return their count and label range."""
    label = col("label")
    examples, label_stats = materialize_with_metrics(
        train_df.select("tokens", label.cast("double")),
        "training-set",
        size=count("*"),
        lowest=F.min(label),
        highest=F.max(label),
    )
    return _with_features(examples), label_stats


def _estimator_params(example_count: int) -> dict:
    return {
        "regParam": _PRIOR_EXAMPLES / example_count,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
        "tol": _TOLERANCE,
    }


def predict_value(
    train_df: DataFrame, inference_df: DataFrame, outlier_share: float
) -> DataFrame:
    """Fit a linear regression and add ``prediction`` to ``inference_df`` (0 without training data).

    Labels are first winsorized by ``outlier_share`` in each tail, so that data entry errors do not
    distort the fit.
    """
    with temporary_tables(train_df.sparkSession):
        examples, label_stats = _prepare_training_data(train_df)
        if not label_stats["size"]:
            return inference_df.withColumn("prediction", lit(0.0))
        lower, upper = examples.approxQuantile(
            "label", [outlier_share, 1 - outlier_share], 1e-4
        )
        if lower == upper:
            return inference_df.withColumn("prediction", lit(lower))
        examples = examples.withColumn("label", clamp(col("label"), lower, upper))
        model = LinearRegression(
            solver="l-bfgs", **_estimator_params(label_stats["size"])
        ).fit(examples)
    clamped_prediction = clamp(
        col("prediction"), label_stats["lowest"], label_stats["highest"]
    )
    return model.transform(_with_features(inference_df)).withColumn(
        "prediction", clamped_prediction
    )


def predict_probability(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that ``label`` is true (0.5 without training data)."""
    with temporary_tables(train_df.sparkSession):
        examples, label_stats = _prepare_training_data(train_df)
        if label_stats["lowest"] == label_stats["highest"]:
            return inference_df.withColumn(
                "score", lit(label_stats["lowest"] if label_stats["size"] else 0.5)
            )
        model = LogisticRegression(
            family="binomial", **_estimator_params(label_stats["size"])
        ).fit(examples)
    positive_probability = vector_to_array(col("probability"))[1]
    return model.transform(_with_features(inference_df)).withColumn(
        "score", positive_probability
    )
