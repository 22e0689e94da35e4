"""Daily price index for the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    lag,
    lit,
    log,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from reelstock.functions.products import product_of
from reelstock.operators.lookups import RESPONSE_ORDER, has_http_status
from reelstock.operators.selection import latest_per_key, with_non_null_column
from reelstock.plans.crawl.products import current_products
from reelstock.sources.tables import load_table


def _is_valid_price(price: Column) -> Column:
    return (price > 0) & (price < float("inf"))


def price_index(stored_products: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Compute an index of the latest known prices relative to stored prices for each logged date.

    A product's state changes only on days with a response. These deltas are aggregated by day and
    then summed cumulatively, which avoids a cross join of products and dates. Logarithms are summed
    as decimals so that a superseded state cancels out exactly.
    """
    fetch_date = to_date("fetched_at").alias("fetch_date")
    price = col("answer.price")
    base_price = col("base")
    not_found = struct(lit(None).cast("double").alias("price"))
    response = when(has_http_status(404), not_found).otherwise(
        product_of(col("body"), ["price"])
    )
    responses = with_non_null_column(
        fetch_log.filter(has_http_status(200) | has_http_status(404)),
        "answer",
        response,
    )
    daily_responses = latest_per_key(
        responses.select("pid", fetch_date, *RESPONSE_ORDER, "answer"),
        ["pid", "fetch_date"],
        RESPONSE_ORDER,
    )
    base_prices = current_products(
        stored_products.select("batch", "slot", "id", "price")
    ).toDF("pid", "base")

    metrics = {
        "products": lit(1),
        "cheaper": (price < base_price).cast("int"),
        "dearer": (price > base_price).cast("int"),
        "log_ratio": (log(price) - log(base_price)).cast("decimal(18, 14)"),
    }
    states = {
        name: when(
            _is_valid_price(price) & _is_valid_price(base_price), expr
        ).otherwise(0)
        for name, expr in metrics.items()
    }
    product_window = Window.partitionBy("pid").orderBy("fetch_date")
    daily_deltas = (
        daily_responses.join(base_prices, "pid")
        .withColumns(states)
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(product_window)
                for name in metrics
            }
        )
        .groupBy("fetch_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    running_totals = {
        name: zeroifnull(F.sum(name).over(Window.orderBy("fetch_date")))
        for name in metrics
    }
    mean_log_ratio = try_divide(col("log_ratio").cast("double"), "products")
    return (
        fetch_log.select(fetch_date)
        .distinct()
        .join(daily_deltas, "fetch_date", "left")
        .withColumns(running_totals)
        .withColumn("price_index", 100 * exp(mean_log_ratio))
        .drop("log_ratio")
    )


def shop_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's daily price index, using stored prices as the baseline."""
    return price_index(
        load_table(spark, data_dir, "stored_products"),
        load_table(spark, data_dir, "fetch_log"),
    )
