"""Product parsing for service responses and batch files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from reelstock.functions.binding import let
from reelstock.functions.strict_json import default_if_absent, parse_array, parse_object

PRODUCT_FIELDS = ("id", "name", "url_key", "price", "description", "images_url")
PRODUCT_SCHEMA = (
    "id bigint, name string, url_key string, price double, description string, "
    "images_url array<string>"
)
# A batch item may also include the requested ID, which can differ from the product's own ID.
ITEM_FIELDS = ("pid", *PRODUCT_FIELDS)

# Source JSON key and type for each field. IDs are read as variants to distinguish numbers from strings.
_RESPONSE_KEYS = {
    "id": "id:variant",
    "name": "name:string",
    "url_key": "url_key:string",
    "price": "price:double",
    "description": "description:string",
    "images_url": "images:array<struct<base_url:string>>",
}
# Stored prices are read as strings because JSON can only represent non-finite values in quotes.
_ITEM_KEYS = _RESPONSE_KEYS | {
    "pid": "pid:bigint",
    "price": "price:string",
    "images_url": "images_url:array<string>",
}


def _build_struct_schema(field_specs: Mapping[str, str], fields: Sequence[str]) -> str:
    return f"struct<{','.join(field_specs[field] for field in fields)}>"


def parse_product_id(value: Column) -> Column:
    """Parse a variant as a bigint; null unless it is a whole number or a string of digits."""
    return regexp_replace(to_json(value), r'^"([0-9]++)"\z|\.0\z', "$1").try_cast(
        "long"
    )


def extract_image_urls(images: Column) -> Column:
    """Return the non-empty ``base_url`` values, preserving order and duplicates; never null."""
    urls = F.filter(images["base_url"], lambda url: url != "")
    return coalesce(urls, array().cast("array<string>"))


def product_of(body: Column, fields: Sequence[str] = PRODUCT_FIELDS) -> Column:
    """Parse a response body into a product struct of ``fields``; null unless the body is a JSON object."""

    def extract_field(response: Column, field: str) -> Column:
        match field:
            case "id":
                return parse_product_id(response[field])
            case "description":
                return default_if_absent(response[field], body, field, default="")
            case "images_url":
                return extract_image_urls(response["images"])
        return response[field]

    def build_product(response: Column) -> Column:
        values = (extract_field(response, field).alias(field) for field in fields)
        return when(response.isNotNull(), struct(*values))

    return let(
        parse_object(body, _build_struct_schema(_RESPONSE_KEYS, fields)), build_product
    )


def parse_batch_items(content: Column, fields: Sequence[str] = ITEM_FIELDS) -> Column:
    """Parse a batch file into structs of ``fields``. An empty item has all fields null.

    Return null if the file is not a single valid JSON array.
    """

    def extract_field(item: Column, field: str) -> Column:
        match field:
            case "id":
                return parse_product_id(item[field])
            case "price":
                return item[field].try_cast("double")
        return item[field]

    return transform(
        parse_array(content, _build_struct_schema(_ITEM_KEYS, fields)),
        lambda item: struct(
            *(extract_field(item, field).alias(field) for field in fields)
        ),
    )
