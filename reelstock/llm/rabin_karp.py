"""Rabin-Karp fingerprints of the word n-grams in a chunk of text.

Let ``prefix[i]`` be the sum of ``word[j] * BASE ** j`` over all ``j < i``, modulo 2 ** 64. The
polynomial hash of any n-gram is the difference of two prefix sums, rescaled to start at power 0, so
one pass supports n-grams of every length. Correctness does not depend on collision-free fingerprints.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelstock.llm.arrays import flatten_bytes, splitmix64
from reelstock.llm.tokens import Tokens, byte_classes, classify_bytes, tokenize

# Spaces and tabs separate words; these punctuation marks and line breaks also end a text segment.
_BYTE_CLASSES = byte_classes(" \t", ".,;:!?\n\v\f\r")
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumulative_prod(np.full(count - 1, base, np.uint64), include_initial=True)


class WordChunk:
    """The concatenated words of texts in one language, dictionary-encoded as ``codes`` into ``vocabulary``.

    ``ends_piece`` flags the last word of each segment; phrases cannot cross segment boundaries.
    A *pointer* is the index of a word in the chunk.
    """

    def __init__(
        self, lang: str, vocabulary: pa.Array, codes: np.ndarray, ends_piece: np.ndarray
    ) -> None:
        self.lang = lang
        self.vocabulary = vocabulary
        self.codes = codes
        self.ends_piece = ends_piece

    @classmethod
    def of_texts(cls, lang: str, texts: pa.Array) -> WordChunk:
        """Tokenize ``texts`` into a chunk, lowercasing ASCII letters."""
        tokens = tokenize(pc.ascii_lower(texts), _BYTE_CLASSES)
        data, offsets = flatten_bytes(tokens.vocabulary)
        is_word = (classify_bytes(data[offsets[:-1]], _BYTE_CLASSES) == 1)[tokens.codes]
        is_boundary = np.append(~is_word, True)
        is_boundary[tokens.bounds] = True
        return cls(
            lang, tokens.vocabulary, tokens.codes[is_word], is_boundary[1:][is_word]
        )

    def packed_words(self) -> bytes:
        """Serialize codes and flags by byte plane, lowest first, so the mostly zero high bytes compress well."""
        words = self.codes.astype("<u4") << 1 | self.ends_piece
        return words.view(np.uint8).reshape(-1, 4).T.tobytes()

    @classmethod
    def unpacked(cls, lang: str, vocabulary: pa.Array, packed: pa.Buffer) -> WordChunk:
        """Deserialize a chunk from the output of ``packed_words``."""
        words = (
            np.stack(np.frombuffer(packed, np.uint8).reshape(4, -1), axis=1)
            .view("<u4")
            .ravel()
        )
        return cls(lang, vocabulary, words >> 1, (words & 1).astype(bool))

    @cached_property
    def _polynomials(self) -> tuple[np.ndarray, np.ndarray]:
        """The prefix sums and the modular inverse of the base's power at each position."""
        terms = Tokens(self.codes, self.vocabulary, np.empty(0)).hashes() * _powers(
            _BASE, len(self.codes)
        )
        return np.cumulative_sum(terms, include_initial=True), _powers(
            pow(_BASE, -1, 1 << 64), len(terms)
        )

    def fingerprints(self, length: int) -> np.ndarray:
        """Return the fingerprint of every window of ``length`` words, with the language mixed into the hash."""
        prefix_sums, inverses = self._polynomials
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        return splitmix64(
            window_sums * inverses[: len(window_sums)]
            + np.uint64(xxh3_64_intdigest(self.lang.encode()))
        )

    def within_pieces(self, length: int) -> np.ndarray:
        """Return a mask of the windows of ``length`` words that lie within a single segment."""
        window_count = max(len(self.codes) - length + 1, 0)
        within_segment = np.ones(window_count, bool)
        for offset in range(length - 1):
            within_segment &= ~self.ends_piece[offset : offset + window_count]
        return within_segment

    def tally(
        self, pointers: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the n-grams at ``pointers``, returning ascending fingerprints with one pointer and count each.

        Occurrences are grouped only if their words are equal, so a fingerprint may repeat on a hash collision.
        """
        fingerprints = self.fingerprints(length)[pointers]
        order = fingerprints.argsort()
        pointers = pointers[order]
        is_run_start = np.arange(len(order)) == 0
        for offset in range(length):
            codes = self.codes[offset:][pointers]
            is_run_start[1:] |= codes[1:] != codes[:-1]
        (run_starts,) = is_run_start.nonzero()
        return (
            fingerprints[order[run_starts]],
            pointers[run_starts],
            np.diff(run_starts, append=len(order)),
        )

    def phrases(self, pointers: np.ndarray, length: int) -> pa.Array:
        """Return the text of the n-grams at ``pointers``, with words joined by single spaces."""
        words = (
            self.vocabulary.take(self.codes[offset:][pointers])
            for offset in range(length)
        )
        return pc.binary_join_element_wise(*words, b" ")
