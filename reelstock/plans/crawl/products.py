"""Extract product fields, versions, prices and aliases from service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

from reelstock.functions.products import PRODUCT_FIELDS, PRODUCT_SCHEMA, product_of
from reelstock.functions.strict_json import json_type, parse_object
from reelstock.operators.lookups import (
    RESPONSE_ORDER,
    has_http_status,
    parse_successful_responses,
)
from reelstock.operators.ordering import lead_scan, row_number, scan_in_order
from reelstock.operators.pointers import follow_pointers
from reelstock.operators.selection import latest_per_key, with_non_null_column
from reelstock.sources.keyed_table import KeyedTable
from reelstock.sources.tables import load_table
from reelstock.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    store_table,
)

_DETAIL_FIELDS = PRODUCT_FIELDS[1:]


def extract_products(fetch_log: DataFrame, path: str) -> DataFrame:
    """Write the product from each distinct successful response and return those rows.

    Each body is parsed once. HTTP 200 responses whose body is not a JSON object are quarantined,
    with the raw body, in ``<path>/readable=false``.
    """
    is_readable = col("product").isNotNull()
    responses = (
        fetch_log.filter(has_http_status(200))
        .withColumn("product", product_of(col("body")))
        .select(
            "log_id",
            "pid",
            "product.*",
            when(~is_readable, col("body")).alias("body"),
            is_readable.alias("readable"),
        )
        .distinct()
    )
    return (
        store_table(responses, path, ["readable"])
        .filter("readable")
        .drop("body", "readable")
    )


def current_products(stored_products: DataFrame) -> DataFrame:
    """Return the latest stored row for each product ID."""
    products_with_id = stored_products.filter(col("id").isNotNull())
    return latest_per_key(products_with_id, ["id"], ["batch", "slot"]).drop(
        "batch", "slot"
    )


def product_catalog(spark: SparkSession, path: str) -> KeyedTable:
    """Return the catalog at ``path``, sequenced so that older responses never overwrite newer ones."""
    schema = f"{PRODUCT_SCHEMA}, fetched_at timestamp_ntz, log_id bigint"
    return KeyedTable(spark, path, schema, key=["id"], sequence=RESPONSE_ORDER)


def refresh_catalog(catalog: KeyedTable, fetch_log: DataFrame) -> DataFrame:
    """Upsert each product's latest response and return the catalog with each row's ``action``."""
    version = catalog.next_version()
    responses = (
        parse_successful_responses(fetch_log)
        .filter(col("id") == col("pid"))
        .drop("pid")
    )
    catalog.upsert(latest_per_key(responses, ["id"], RESPONSE_ORDER), version)

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        fields = struct(*RESPONSE_ORDER).alias("answer"), struct(*_DETAIL_FIELDS).alias(
            "details"
        )
        return df.select("id", struct(*fields).alias(name))

    old, new = col("old"), col("new")
    details = when(old.isNull() | (new["answer"] > old["answer"]), new).otherwise(old)[
        "details"
    ]
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(details == old["details"], "unchanged")
        .otherwise("updated")
    )
    return (
        nest_columns(catalog.read(before=version), "old")
        .join(nest_columns(catalog.changes(version), "new"), "id", "full")
        .select("id", action.alias("action"), details.alias("details"))
        .select("id", "action", "details.*")
    )


def build_price_periods(fetch_log: DataFrame) -> DataFrame:
    """Return the periods of constant price for each requested ID.

    A reverse chronological scan finds the observations that start a period and counts the
    observations from each one onward. A second scan, over the period starts only, links consecutive
    periods. Both are range-partitioned, so a hot key requested by every run is spread across tasks.
    """
    price = col("price")
    remaining_count = col("from_here_on")
    observations = (
        parse_successful_responses(fetch_log, ["price"])
        .filter(price.isNotNull())
        .distinct()
    )
    period_starts = scan_in_order(
        observations,
        [desc(name) for name in RESPONSE_ORDER],
        ["pid"],
        from_here_on=row_number(),
        previous_price=lead_scan(price),
    ).filter(~price.eqNullSafe(col("previous_price")))
    periods = scan_in_order(
        period_starts,
        RESPONSE_ORDER,
        ["pid"],
        period_no=row_number(),
        valid_to=lead_scan(col("fetched_at")),
        later_sightings=lead_scan(remaining_count),
    )
    return periods.select(
        "pid",
        col("period_no").cast("int"),
        price,
        "previous_price",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        (remaining_count - coalesce("later_sightings", lit(0))).alias("sightings"),
    )


def response_shapes(fetch_log: DataFrame) -> DataFrame:
    """Profile how often and when each top-level key and JSON type appears in successful responses.

    Responses are reduced to their keys and types before deduplication to avoid shuffling bodies.
    """
    entries = map_entries(parse_object(col("body"), "map<string,variant>"))
    shape = transform(
        entries,
        lambda entry: struct(
            entry["key"].alias("json_key"), json_type(entry["value"]).alias("json_type")
        ),
    )
    shapes, metrics = materialize_with_metrics(
        with_non_null_column(fetch_log.filter(has_http_status(200)), "shape", shape)
        .select("log_id", "fetched_at", "shape")
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("answers"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        ),
        "response-shapes",
        answers=F.sum("answers"),
    )
    return (
        shapes.select(
            inline(array_distinct("shape")), "answers", "first_seen", "last_seen"
        )
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("answers").alias("body_count"),
            (F.sum("answers") / metrics["answers"]).alias("body_share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def resolve_aliases(fetch_log: DataFrame) -> DataFrame:
    """Resolve each ID whose latest response contains a different ID to its canonical product ID."""
    responses = parse_successful_responses(fetch_log, ["id"]).filter(
        col("id").isNotNull()
    )
    alias_edges = (
        latest_per_key(responses, ["pid"], RESPONSE_ORDER)
        .filter(col("id") != col("pid"))
        .select(col("pid").alias("node"), col("id").alias("target"))
    )
    return (
        follow_pointers(alias_edges)
        .withColumn("hops", col("hops").cast("int"))
        .toDF("pid", "target_id", "final_id", "hops", "in_loop")
    )


def product_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six product fields from the raw responses."""
    return extract_products(
        load_table(spark, data_dir, "fetch_log"), scratch_path(spark, "products")
    )


def product_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a catalog from the stored products and refresh it from the fetch log."""
    catalog = product_catalog(spark, scratch_path(spark, "product-catalog"))
    catalog.upsert(
        current_products(load_table(spark, data_dir, "stored_products")), version=0
    )
    return refresh_catalog(catalog, load_table(spark, data_dir, "fetch_log"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every product's price history."""
    return materialize(
        build_price_periods(load_table(spark, data_dir, "fetch_log")), "price-history"
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys and types appear in the responses, and when."""
    return response_shapes(load_table(spark, data_dir, "fetch_log"))


def product_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged listings to their canonical products."""
    return resolve_aliases(load_table(spark, data_dir, "fetch_log"))
