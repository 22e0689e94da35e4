"""ID parsing and request URL construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace, substring_index, when

ID_PLACEHOLDER = "{}"
EXAMPLE_URL_TEMPLATE = "https://api.shop.example/products/{}"


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a bigint; null unless it contains only ASCII digits and is in range."""
    return when(text.rlike(r"^[0-9]++\z"), text.try_cast("long"))


def line_id(line: Column) -> Column:
    """Trim a line and parse the ID before its first comma; null if invalid."""
    return parse_id(substring_index(btrim(line, lit(" \t\r\n")), ",", 1))


def request_url(pid: Column, template: str = EXAMPLE_URL_TEMPLATE) -> Column:
    """Build a request URL by replacing ``{}`` in ``template`` with the ID."""
    if ID_PLACEHOLDER not in template:
        raise ValueError(
            f"The URL template needs {ID_PLACEHOLDER} for the ID: {template!r}"
        )
    return replace(lit(template), lit(ID_PLACEHOLDER), pid.cast("string"))
