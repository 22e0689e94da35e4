"""Tests comparing exact substring deduplication with brute-force sliding-window counts."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstock.llm.repeats import remove_repeats, repeated_passages
from reelstock.llm.windows import find_repeated_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_texts,
)
from tests.support import get_physical_plan, collect_tuples


def brute_force_repeats(texts: dict, window_size: int) -> list[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[n : n + window_size]
        for data in encoded.values()
        for n in range(len(data) - window_size + 1)
    )
    rows = []
    for doc_id, data in sorted(encoded.items()):
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - window_size + 1):
            if counts[data[n : n + window_size]] > 1:
                duplicate_mask[n : n + window_size] = b"x" * window_size
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return rows


def repetitive_texts() -> list:
    rng = Random(3)
    passage = generate_text(rng, 90)
    line = generate_text(rng, 20)
    base_text = generate_text(rng, 600)
    at_threshold, below_threshold = (
        generate_text(rng, 99)[:length] for length in (200, 199)
    )
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 70)} {shared} {generate_text(rng, 70)}"
            for shared in [passage, line] * 25
        ),
        *(
            apply_random_edits(rng, base_text, num_edits)
            for num_edits in (0, 0, 0, 1, 2, 3, 5, 8)
        ),
        *(
            f"{delimiter}{shared}{delimiter}"
            for shared in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        at_threshold + passage,
        *(
            "q" * 200,
            "r" * 201,
            "st" * 5000,
            "abc" * 67 + "a",
            "é" + "ü" * 99 + "à",
            "©" + "ü" * 99 + "á",
        ),
        f"{(intra_doc_repeat := generate_text(rng, 80))}|{intra_doc_repeat}",
        f"{generate_text(rng, 17_000)} {passage} {generate_text(rng, 20_000)}",
    ]


@pytest.mark.parametrize(
    ("window", "crowded"), [(200, 10_000), (200, 3), (45, 3), (13, 10_000)]
)
def test_removes_exactly_the_bytes_in_repeated_windows(many_tasks, window, crowded):
    texts = repetitive_texts()
    result_df = remove_repeats(documents(many_tasks, texts), window, crowded)
    assert sorted(collect_tuples(result_df)) == brute_force_repeats(
        dict(enumerate(texts)), window
    )


def test_report_hashes_deduplicated_bytes_and_scans_input_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    report_df = repeated_passages(spark, data_dir)
    assert sorted(collect_tuples(report_df)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            load_sample_texts(data_dir), 200
        )
    ]
    assert (
        get_physical_plan(report_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


@settings(deadline=None)
@given(st.text("ab\x00", max_size=30), st.integers(1, 4), st.integers(1, 20))
def test_radix_sort_returns_repeated_windows_in_sorted_order(
    pattern, num_repeats, depth
):
    data = ((pattern + "a") * num_repeats + pattern[::-1]).encode()
    windows = [data[n : n + depth] for n in range(len(data) - depth + 1)]
    suffixes = np.arange(len(windows))
    offsets = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), suffixes, np.zeros_like(suffixes), depth
    )
    assert sorted(offsets) == [
        n for n, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert [windows[n] for n in offsets] == sorted(windows[n] for n in offsets)
