"""Secret scanning based on known credential patterns and high-entropy strings.

Every long run of key characters is a candidate. Each character class has its own window size and
entropy threshold, since 24 random hexadecimal digits carry fewer bits than 24 Base64 characters. A run
shorter than its window is scored as a whole. The scan is a single pass and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from reelstock.llm.corpus import load_corpus_table
from reelstock.llm.spans import (
    SPAN_FIELDS,
    SPAN_TYPE,
    Detector,
    detect,
    sort_spans,
    scan_texts,
    span_summary,
)

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
CREDENTIALS = (
    Detector(
        "assign",
        re.compile(
            rf"""({_SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda match: len(match[2]) >= 12,
    ),
    Detector("access", re.compile("AKIA[A-Z0-9]{14,}")),
)
DETECTORS = (*CREDENTIALS, Detector("hex", re.compile("[0-9a-f]{16,}")))
# Below this length, entropy cannot distinguish a key from a word.
SHORTEST_KEY = 16
_CANDIDATE = re.compile(f"[A-Za-z0-9+/_-]{{{SHORTEST_KEY},}}")
_PATH_WORD = re.compile("(?<![^/])[a-z_-]*+/")


class CharacterClass(NamedTuple):
    """An alphabet, the subsets a key must each draw from, and its window size and entropy threshold."""

    name: str
    alphabet: str
    parts: tuple[str, ...]
    window: int
    min_bits: float


# Smallest alphabet first. Thresholds are about two standard deviations below the mean of random windows.
CLASSES = (
    CharacterClass("hex", "0-9a-fA-F", ("0-9", "a-fA-F"), 24, 3.0),
    CharacterClass("upper", "0-9A-Z", ("0-9", "A-Z"), 20, 3.4),
    CharacterClass("lower", "0-9a-z", ("0-9", "a-z"), 24, 3.7),
    CharacterClass("base64", "0-9A-Za-z+/_-", ("0-9", "A-Z", "a-z"), 24, 4.0),
)
# High-entropy strings that are not secrets: UUIDs, integrity digests, placeholders and alphabets.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)0123456789|abcdefghij",
)


def peak_entropy(text: str, window: int) -> float:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window`` of ``text``.

    The entropy is ``log2(w) - sum(c * log2(c)) / w`` over the counts ``c``, so each step only updates
    the terms of the incoming and outgoing characters. Returns 0 if ``text`` is shorter than the window.
    """
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    counts = Counter()
    total, min_total = 0.0, terms[window]
    for position, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window:
            min_total = min(min_total, total)
            outgoing = text[position - window]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1
    return (terms[window] - min_total) / window


def _mean_entropy(alphabet: str, length: int) -> float:
    """Return the expected entropy of a random string over an ASCII character class."""
    size = len(re.findall(f"[{alphabet}]", bytes(range(128)).decode()))
    probabilities = {
        n: math.comb(length, n) * (size - 1) ** (length - n) / size**length
        for n in range(1, length + 1)
    }
    return size * sum(
        p * n / length * math.log2(length / n) for n, p in probabilities.items()
    )


def threshold(char_class: CharacterClass, length: int) -> float:
    """Return the entropy threshold for a window of ``length``, keeping the class's margin below the mean."""
    _, alphabet, _, window, min_bits = char_class
    if length == window:
        return min_bits
    return min_bits - (
        _mean_entropy(alphabet, window) - _mean_entropy(alphabet, length)
    )


def _find_high_entropy_runs(
    candidate: re.Match, classes: Sequence[CharacterClass]
) -> Iterator[dict]:
    """Yield the candidate's runs that contain a high-entropy window, under the narrowest matching class."""
    reported = set()
    for char_class in classes:
        run_pattern = re.compile(
            f"[{char_class.alphabet}]{{{min(SHORTEST_KEY, char_class.window)},}}"
        )
        for run in run_pattern.finditer(candidate.string, *candidate.span()):
            if run.span() in reported or not all(
                re.search(f"[{part}]", run[0]) for part in char_class.parts
            ):
                continue
            window = min(char_class.window, len(run[0]))
            if (bits := peak_entropy(run[0], window)) >= threshold(char_class, window):
                reported.add(run.span())
                yield {
                    "kind": f"entropy_{char_class.name}",
                    "start": run.start(),
                    "end": run.end(),
                    "bits": bits,
                }


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and secret ``spans`` for every row, including duplicates and null IDs.

    Span kinds are those of ``DETECTORS``, which cover the full match, and ``entropy_<class>``, which
    also have ``bits``. A key matching an ``allow_list`` pattern gets no entropy span, though the
    detectors still apply to it. Plain-word path segments before a key, such as ``example/keys/``, are
    not treated as part of it. Texts are never truncated, and null or empty texts have no spans. Spans
    with the same start are ordered by kind. Other columns are ignored, and empty input returns no
    rows.
    """
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def scan(text: str) -> list[dict]:
        spans = detect(text, DETECTORS)
        for candidate in _CANDIDATE.finditer(text):
            runs = list(_find_high_entropy_runs(candidate, classes))
            if runs and not any(
                pattern.search(_PATH_WORD.sub("", candidate[0]))
                for pattern in allow_patterns
            ):
                spans += runs
        return spans

    @arrow_udf(f"array<struct<{SPAN_FIELDS}, bits: double>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        prefilter = f"{_CANDIDATE.pattern}|(?i:{_SECRET_NAMES})"
        return scan_texts(
            texts, prefilter, scan, pa.struct([*SPAN_TYPE, ("bits", pa.float64())])
        )

    text = col("text").cast("string")
    return docs.select(
        "doc_id", text, sort_spans(scan_batch(text), DETECTORS).alias("spans")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    findings = find_secrets(load_corpus_table(spark, data_dir))
    return findings.select("doc_id", *span_summary(col("spans"), DETECTORS))
