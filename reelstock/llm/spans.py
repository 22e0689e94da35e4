"""Text span utilities: regex detectors, summaries and redaction.

A span has a ``kind``, a ``start`` and an exclusive ``end``, given as zero-based code point offsets.
A document's spans are sorted by start, then by kind in detector order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

SPAN_FIELDS = "kind: string, start: bigint, end: bigint"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Detector(NamedTuple):
    """A regex whose leftmost, non-overlapping matches become spans if they pass validation."""

    kind: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], object] = bool


def detect(text: str, detectors: Iterable[Detector]) -> list[dict]:
    """Return the spans found by each detector in turn. Rejected matches are not retried at shorter lengths."""
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, accepts in detectors
        for match in pattern.finditer(text)
        if accepts(match)
    ]


def scan_texts(
    texts: pa.Array, prefilter: str, scan: Callable[[str], list], item_type: pa.DataType
) -> pa.Array:
    """Apply ``scan`` to texts matching the RE2 ``prefilter``. Other texts and nulls get an empty list."""
    is_candidate = pc.match_substring_regex(texts, prefilter).to_pylist()
    results = [
        scan(texts[row].as_py()) if matched else []
        for row, matched in enumerate(is_candidate)
    ]
    return pa.array(results, pa.list_(item_type))


def sort_spans(spans: Column, detectors: Sequence[Detector]) -> Column:
    """Sort ``spans`` by start, then kind. Kinds without a detector sort last."""
    reversed_kinds = lit([detector.kind for detector in reversed(detectors)])
    keyed = transform(
        spans,
        lambda span: struct(
            span["start"],
            -array_position(reversed_kinds, span["kind"]),
            span.alias("span"),
        ),
    )
    return sort_array(keyed)["span"]


def _format_spans(spans: Column) -> Column:
    items = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(items, ",")


def span_summary(spans: Column, detectors: Sequence[Detector]) -> list[Column]:
    """Return an ``n_<kind>`` count per detector, ``base_sha256`` of their spans, and all ``spans`` as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in detectors]
    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Overlapping spans share the first span's placeholder."""

    @arrow_udf("string")
    def redacted(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redacted(text, spans)
