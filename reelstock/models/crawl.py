"""Models for predicting retry outcomes and product prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    lit,
    log1p,
    size,
    transform,
)

from reelstock.functions.numbers import number
from reelstock.models.linear import (
    is_holdout,
    predict_probability,
    predict_value,
    tag_tokens,
    words,
)
from reelstock.operators.lookups import LOOKUP_KEY, collect_attempts, retries
from reelstock.plans.crawl.products import current_products
from reelstock.sources.tables import load_table
from reelstock.workspace import materialize


def _response_token(attempt: Column) -> Column:
    return coalesce(attempt["exception"], attempt["http_status"].cast("string"))


def score_retries(log: DataFrame) -> DataFrame:
    """Predict the probability that each retry gets a final response, for a 20% holdout of runs.

    Features use only the responses that the lookup received before that retry.
    """
    previous_attempt = col("tried")
    responses = transform("history", _response_token)
    latest_response = _response_token(previous_attempt)
    repeat_count = size(
        F.filter(responses, lambda response: response.eqNullSafe(latest_response))
    )
    retry_after_bucket = floor(log1p(number(previous_attempt["retry_after"])))
    tokens = concat(
        tag_tokens("attempt", previous_attempt["attempt"]),
        tag_tokens(
            "latest",
            array(latest_response, concat_ws("*", latest_response, repeat_count)),
        ),
        tag_tokens("seen", responses),
        tag_tokens("wait", retry_after_bucket),
    )
    examples = retries(collect_attempts(log, ["retry_after"])).select(
        *LOOKUP_KEY,
        previous_attempt["attempt"].alias("attempt"),
        col("retry.is_final").alias("label"),
        tokens.alias("tokens"),
    )
    examples = materialize(examples, "retries")
    scored = predict_probability(
        examples.filter(~is_holdout("run_id")), examples.filter(is_holdout("run_id"))
    )
    return scored.select(
        *LOOKUP_KEY, "attempt", col("label").alias("next_is_final"), "score"
    )


def estimate_prices(stored_products: DataFrame) -> DataFrame:
    """Estimate prices from text fields for unpriced products and a 20% holdout."""
    price = col("price")
    # The first words of a listing usually identify the product type and brand.
    leading_tokens = (
        tag_tokens(f"{column}{position}", F.slice(words(column), position, 1))
        for column in ("name", "url_key")
        for position in (1, 2)
    )
    tokens = concat(
        *leading_tokens,
        tag_tokens("title", words("name", "url_key")),
        words("description"),
    )
    products = materialize(
        current_products(stored_products).drop("images_url"), "products"
    )
    examples = products.withColumns({"tokens": tokens, "label": F.log(price)})
    has_valid_price = coalesce((price > 0) & (price < float("inf")), lit(False))
    is_training = has_valid_price & ~is_holdout("id")
    estimates = predict_value(
        examples.filter(is_training), examples.filter(~is_training), outlier_share=0.005
    )
    return estimates.select("id", price, exp("prediction").alias("expected_price"))


def retry_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely the next attempt is to get a final response."""
    return score_retries(load_table(spark, data_dir, "fetch_log"))


def product_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices from product text to detect incorrect prices and impute missing ones."""
    return estimate_prices(load_table(spark, data_dir, "stored_products"))
