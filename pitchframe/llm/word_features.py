"""Vectorised word offsets and word, prefix and suffix hashes for a block of texts."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchframe.llm.arrays import lengths_to_offsets, mix64

SPANS_TYPE = "array<struct<start: int, end: int>>"

_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """The lowercased words (runs of Unicode letters, digits and marks) of a batch of texts, in order.

    ``owners`` holds each word's text index, and ``first`` flags the first word of each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        strings = texts.to_pylist()
        self.text_count = len(strings)
        self._text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in strings], dtype=np.int64)
        )
        letters = _build_letter_table().take(
            np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), dtype="<u4")
        )
        boundaries = np.flatnonzero(np.diff(letters > 0, prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        word_counts = np.diff(np.searchsorted(self._starts, self._text_starts))
        self.owners = np.repeat(np.arange(self.text_count), word_counts)
        self.first = np.diff(self.owners, prepend=-1) > 0

        # Polynomial rolling hash: with prefix sums of letter * BASE ** position, one subtraction hashes any substring.
        self._powers = np.cumprod(
            np.full(len(letters) + 1, _HASH_BASE, dtype=np.uint64)
        )
        self._sums = np.zeros(len(letters) + 1, dtype=np.uint64)
        np.cumsum(letters * self._powers[:-1], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.owners)

    def hashes(self) -> np.ndarray:
        return self._hash(self._starts, self._ends, kind=0)

    def prefix_hashes(self, length: int) -> np.ndarray:
        return self._hash(
            self._starts, np.minimum(self._starts + length, self._ends), kind=2 * length
        )

    def suffix_hashes(self, length: int) -> np.ndarray:
        return self._hash(
            np.maximum(self._ends - length, self._starts),
            self._ends,
            kind=2 * length + 1,
        )

    def to_spans(self, tags: np.ndarray) -> pa.ListArray:
        """Return the start and end code point offsets of each run of tagged words, grouped by text."""
        is_continuation = tags & np.roll(tags, 1) & ~self.first
        is_start = tags & ~is_continuation
        is_end = tags & ~np.roll(is_continuation, -1)
        text_starts = self._text_starts[self.owners[is_start]]
        offsets = [
            (pos - text_starts).astype(np.int32)
            for pos in (self._starts[is_start], self._ends[is_end])
        ]
        bounds = lengths_to_offsets(
            np.bincount(self.owners[is_start], minlength=self.text_count)
        )
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32),
            pa.StructArray.from_arrays(offsets, ["start", "end"]),
        )

    def to_tags(self, spans: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the words that overlap a span in their text. Null and empty spans are ignored."""
        spans = spans.combine_chunks()
        text_indices = pc.list_parent_indices(spans).to_numpy()
        text_starts = self._text_starts[text_indices]
        text_ends = self._text_starts[text_indices + 1] - 1
        starts, ends = pc.list_flatten(spans).flatten()
        is_valid = pc.less(starts, ends).fill_null(False).to_numpy(False)
        starts, ends = (
            np.clip(text_starts + pos.fill_null(0).to_numpy(), text_starts, text_ends)[
                is_valid
            ]
            for pos in (starts, ends)
        )
        start_counts = np.bincount(
            np.searchsorted(self._ends, starts, side="right"), minlength=len(self) + 1
        )
        end_counts = np.bincount(
            np.searchsorted(self._starts, ends), minlength=len(self) + 1
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def _hash(self, starts: np.ndarray, ends: np.ndarray, kind: int) -> np.ndarray:
        end_aligned = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][
            starts
        ]
        return mix64(
            end_aligned * np.uint64(pow(_HASH_BASE, -len(self._powers), 2**64))
            + np.uint64(kind)
        )


def chunk_at_word_boundaries(text: str, chunk_chars: int) -> Iterator[slice]:
    """Yield slices of about ``chunk_chars`` code points that cover the text without splitting a word."""
    start, letters = 0, _build_letter_table()
    while start < len(text):
        stop = next(
            (
                i
                for i in range(start + chunk_chars, len(text))
                if not letters[ord(text[i])]
            ),
            len(text),
        )
        yield slice(start, stop)
        start = stop


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps word characters to their lowercase code point and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ),
        "u4",
    )
