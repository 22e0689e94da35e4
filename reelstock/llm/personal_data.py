"""Finding and masking personal data.

Exact detectors find e-mail and IP addresses, card numbers and phone numbers. These are the seeds of
a bootstrap over the words around them, which finds identifiers of shapes that no detector knows,
such as ``jo(at)example.org`` after "write to". An identifier is any word, of any length, that is not
spelled like prose: it has a digit or an at sign, joins words as a handle does, or is capitalized
within a sentence. Only identifiers and their contexts are shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    regexp_replace,
    struct,
)

from reelstock.llm.bootstrapping import BootstrapSettings, discover_instances
from reelstock.llm.corpus import load_corpus_table, deduplicate_by_id
from reelstock.llm.spans import (
    SPAN_FIELDS,
    SPAN_TYPE,
    Detector,
    detect,
    sort_spans,
    redact,
    scan_texts,
    span_summary,
)
from reelstock.operators.skew import find_hot_keys, salted_join
from reelstock.workspace import materialize_with_count


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The first two patterns consume or skip an entire non-matching run, which keeps the search linear-time.
DETECTORS = (
    Detector(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda m: m[1],
    ),
    Detector(
        "ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address
    ),
    Detector("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    Detector(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)

_WORD = re.compile(r"\S+")
_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")
_HANDLE_OR_NAME = "[A-Za-z][._][A-Za-z]|[a-z] ?[A-Z][a-z]"
# Combines the two patterns above, using single-character matches so none consumes the start of the next.
_IDENTIFIER_HINT = re.compile(
    f"{_DIGIT_OR_AT_SIGN.pattern}|[._](?<=[A-Za-z].)(?=[A-Za-z])|[A-Z](?:(?<=[a-z].)|(?<=[a-z] .))(?=[a-z])"
)
_NAME = re.compile("[A-Z][a-z]++ [A-Z][a-z]++[.,;:!?]*")
_NUMERIC = re.compile(r"[0-9()+/-]+[.,;:!?]*")
_OUTER_PUNCTUATION = "\"'.,;:!?<>[]{}()*#$%&|"
# Number of words (before, after) an instance in each of its context patterns.
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
_MENTION_TYPE = pa.struct(
    [*SPAN_TYPE, ("instance", pa.string()), ("patterns", pa.list_(pa.string()))]
)


def _find_identifiers(
    text: str, starts: list[int], ends: list[int], excluded: set[int]
) -> list[dict]:
    """Find candidate identifier spans outside the ``excluded`` words. Digit groups and full names are merged."""
    groups: list[list[int]] = []
    for word_idx in sorted(
        {bisect_right(ends, match.start()) for match in _IDENTIFIER_HINT.finditer(text)}
        - excluded
    ):
        is_adjacent = (
            groups
            and groups[-1][-1] == word_idx - 1
            and text[ends[word_idx - 1] : starts[word_idx]] == " "
        )
        if is_adjacent and (
            all(
                _NUMERIC.fullmatch(text, starts[i], ends[i])
                for i in (word_idx - 1, word_idx)
            )
            or _NAME.fullmatch(text, starts[word_idx - 1], ends[word_idx])
        ):
            groups[-1].append(word_idx)
        else:
            groups.append([word_idx])
    spans = []
    for group in groups:
        raw_text = text[starts[group[0]] : ends[group[-1]]]
        if identifier := raw_text.strip(_OUTER_PUNCTUATION):
            start = starts[group[0]] + raw_text.index(identifier)
            spans.append({"kind": None, "start": start, "end": start + len(identifier)})
    return spans


def _extract_mentions(text: str, further: Sequence[Detector]) -> list[dict]:
    """Return detector matches and candidate identifiers (null kind), each with its context patterns."""
    starts, ends = map(list, zip(*(word.span() for word in _WORD.finditer(text))))

    def get_word_indices(span: dict) -> range:
        return range(
            bisect_right(ends, span["start"]), bisect_left(starts, span["end"])
        )

    def get_context_token(word_idx: int) -> str:
        if not 0 <= word_idx < len(starts):
            return "<edge>"
        if _DIGIT_OR_AT_SIGN.search(text, starts[word_idx], ends[word_idx]):
            return "<code>"
        return text[starts[word_idx] : ends[word_idx]].lower()

    spans = detect(text, [*(DETECTORS if "@" in text else DETECTORS[1:]), *further])
    spans += _find_identifiers(
        text, starts, ends, {i for span in spans for i in get_word_indices(span)}
    )
    for span in spans:
        word_indices = get_word_indices(span)
        before = [
            get_context_token(i)
            for i in range(word_indices.start - 3, word_indices.start)
        ]
        after = [
            get_context_token(i)
            for i in range(word_indices.stop, word_indices.stop + 2)
        ]
        span["instance"] = text[span["start"] : span["end"]]
        span["patterns"] = [
            " ".join([*before[3 - left :], "_", *after[:right]])
            for left, right in _CONTEXT_WINDOWS
        ]
    return spans


def _spans_by_document(
    docs: DataFrame, settings: BootstrapSettings, further: Sequence[Detector] = ()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with at least one span."""
    prefilter = "|".join(
        [
            _DIGIT_OR_AT_SIGN.pattern,
            _HANDLE_OR_NAME,
            *(f"(?i:{d.pattern.pattern})" for d in further),
        ]
    )

    @arrow_udf(
        f"array<struct<{SPAN_FIELDS}, instance: string, patterns: array<string>>>"
    )
    def find_mentions(texts: pa.Array) -> pa.Array:
        return scan_texts(
            texts,
            prefilter,
            lambda text: _extract_mentions(text, further),
            _MENTION_TYPE,
        )

    mentions, row_count = materialize_with_count(
        docs.select("doc_id", inline(find_mentions("text"))), "mentions"
    )
    seeds = mentions.filter(col("kind").isNotNull())
    candidates = mentions.filter(col("kind").isNull())
    # Contexts with no actual words, such as a text boundary, carry no signal about the instance.
    is_lexical = regexp_replace("pattern", "<edge>|<code>", "").rlike(r"\p{L}")
    occurrences = mentions.select(
        "instance", explode("patterns").alias("pattern")
    ).filter(is_lexical)
    discovered = discover_instances(occurrences, seeds, settings).withColumn(
        "kind", concat(lit("likely_"), "kind")
    )
    inferred_mentions = salted_join(
        candidates.drop("kind"),
        discovered,
        "instance",
        hot=find_hot_keys(candidates, "instance", row_count),
    )
    span = struct("kind", "start", "end").alias("span")
    return (
        seeds.select("doc_id", span)
        .unionByName(inferred_mentions.select("doc_id", span))
        .groupBy("doc_id")
        .agg(sort_spans(collect_list("span"), DETECTORS).alias("spans"))
        .hint("shuffle_hash")
    )


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text`` and PII ``spans`` for every document (see ``deduplicate_by_id``).

    Span kinds come from ``DETECTORS``, or are ``likely_<kind>`` for identifiers found by bootstrapping.
    Every occurrence of a discovered identifier is reported. Null and empty texts have no spans, and long
    texts are not truncated. Ties between equally likely kinds go to the alphabetically last one. Other
    columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    with_spans = docs.join(_spans_by_document(docs, settings), "doc_id", "left")
    return with_spans.withColumn("spans", coalesce("spans", array()))


def mask_personal_data(
    docs: DataFrame,
    *columns: str,
    settings: BootstrapSettings = BootstrapSettings(),
    further: Sequence[Detector] = (),
) -> DataFrame:
    """Replace PII with placeholders in every document, keeping the extra ``columns`` (see ``deduplicate_by_id``).

    Detectors in ``further`` add spans and seeds of other kinds. Their patterns must be RE2-compatible.
    """
    docs = deduplicate_by_id(docs, *columns)
    doc_spans = _spans_by_document(docs, settings, further)
    masked = redact(docs["text"], doc_spans["spans"]).alias("text")
    return docs.join(doc_spans, "doc_id", "left").select(
        "doc_id", masked, *(docs[name] for name in columns)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    with_spans = find_personal_data(load_corpus_table(spark, data_dir))
    return with_spans.select("doc_id", *span_summary(col("spans"), DETECTORS))
