"""Vectorized tokenization of a batch of texts.

A token is a maximal run of bytes of the same class; class 0 marks separators. All bytes of non-ASCII
characters are classified as letters, so multi-byte characters are never split.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelstock.llm.arrays import binary_array, counts_to_offsets, flatten_bytes


def byte_classes(separators: str, punctuation: str = "") -> bytes:
    """Build a lookup table from byte to class: 0 for separators, 2 for punctuation and 1 otherwise."""
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in punctuation else 1
        for byte in range(256)
    )


WHITESPACE_BYTE_CLASSES = byte_classes(string.whitespace)
TERM_BYTE_CLASSES = byte_classes(string.whitespace + string.punctuation)
TERM_AND_PUNCTUATION_BYTE_CLASSES = byte_classes(string.whitespace, string.punctuation)


class Tokens(NamedTuple):
    """The dictionary-encoded tokens of all texts in order, with each text's token offsets."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is consistent across tasks."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            self.codes
        ]


def classify_bytes(data: np.ndarray, classes: bytes) -> np.ndarray:
    """Return the class of each byte."""
    return np.frombuffer(data.tobytes().translate(classes), np.uint8)


def _token_lengths_and_offsets(
    class_ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length of every token and each text's token offsets."""
    is_boundary = np.zeros(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    in_token = class_ids > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    return np.flatnonzero(is_boundary[1:] & in_token) + 1 - starts, starts.searchsorted(
        text_offsets
    )


def count_tokens(
    texts: pa.Array, classes: bytes = WHITESPACE_BYTE_CLASSES
) -> np.ndarray:
    """Count the tokens in each text. Null texts have no tokens."""
    data, text_offsets = flatten_bytes(texts)
    return np.diff(
        _token_lengths_and_offsets(classify_bytes(data, classes), text_offsets)[1]
    )


def tokenize(texts: pa.Array, classes: bytes = WHITESPACE_BYTE_CLASSES) -> Tokens:
    """Split each text into tokens. Null texts have no tokens."""
    data, text_offsets = flatten_bytes(texts)
    class_ids = classify_bytes(data, classes)
    lengths, token_offsets = _token_lengths_and_offsets(class_ids, text_offsets)
    encoded = binary_array(
        data[class_ids > 0], counts_to_offsets(lengths)
    ).dictionary_encode()
    return Tokens(encoded.indices.to_numpy(), encoded.dictionary, token_offsets)
