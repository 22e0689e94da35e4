"""Deduplicate product images and group product variants by shared images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode

from reelstock.operators.components import connected_components
from reelstock.operators.skew import salted_join
from reelstock.sources.tables import load_table

# An image used by more products than this is a placeholder, not evidence that they are variants.
PLACEHOLDER_PRODUCT_THRESHOLD = 20


def _explode_image_urls(stored_products: DataFrame) -> DataFrame:
    return (
        stored_products.filter(col("id").isNotNull())
        .select("id", posexplode("images_url").alias("place", "url"))
        .filter(col("url") != "")
    )


def distinct_images(stored_products: DataFrame) -> DataFrame:
    """Return one row per image URL with its product count, cover image count and lowest product ID."""
    return (
        _explode_image_urls(stored_products)
        .groupBy("url", "id")
        .agg(F.min("place").alias("place"))
        .groupBy("url")
        .agg(
            count("*").alias("product_count"),
            count_if(col("place") == 0).alias("cover_count"),
            F.min("id").alias("first_id"),
        )
    )


def find_variant_groups(
    stored_products: DataFrame,
    placeholder_threshold: int = PLACEHOLDER_PRODUCT_THRESHOLD,
) -> DataFrame:
    """Group products into connected components by shared images, excluding placeholder images."""
    shared_images = distinct_images(stored_products).filter(
        col("product_count").between(2, placeholder_threshold)
    )
    edges = salted_join(
        _explode_image_urls(stored_products).select("url", col("id").alias("node")),
        shared_images.select("url", col("first_id").alias("other")),
        "url",
    )
    nodes = stored_products.select(col("id").alias("node")).dropna()
    return connected_components(nodes, edges).toDF("id", "group_id", "group_size")


def image_download_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct product image."""
    return distinct_images(load_table(spark, data_dir, "stored_products"))


def product_image_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the listings that are variants of the same product."""
    return find_variant_groups(load_table(spark, data_dir, "stored_products"))
