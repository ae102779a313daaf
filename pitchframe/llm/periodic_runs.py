"""Finding the stretches in which a text repeats the same words over and over, as maximal pairs.

A *maximal pair* is two occurrences of some words that differ both in the word before and in the word after.
If they are ``depth`` words long and ``period`` apart, and touch or overlap, they cover a stretch of
``depth + period`` words that has this period and can't be extended. So the runs are the maximal pairs that lie
close enough for their depth.

The pairs come from a bottom-up walk of the LCP-interval tree, in which every interval lists its positions by
the word to their left (Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays",
2004). The lists are sorted and the smaller is merged into the larger, so that distant pairs are never formed
(Brodal et al., "Finding Maximal Pairs with Bounded Gap", 1999). Texts are handled where they lie, without a
shuffle, and all texts of a block share one suffix array.
"""

from array import array
from bisect import bisect, insort
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import lengths_to_offsets
from pitchframe.llm.columns import to_valid_utf8
from pitchframe.llm.suffixes import build_lcp_array, build_suffix_array
from pitchframe.llm.tasks import map_text_blocks

RUN_FIELDS = ("start", "length", "period")

_RUNS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in RUN_FIELDS)}>>"
_BLOCK_BYTES = 1 << 19
_WHITE_SPACE = list(b" \t\n\v\f\r")

ClassLists = dict[int, array]
"""The positions of an interval in ascending order, keyed by the preceding word."""


def find_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_repeats: int = 4,
    keep_layout: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, the ``runs`` in its full ``text`` and the ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and a minimal
    ``period``; it spans at least ``min_length`` words and ``min_repeats`` periods, and can't be extended in either
    direction. Runs may overlap or nest, and are sorted by start and then period. Collapsing removes the words
    of each run after its first period and joins the rest with single spaces. With ``keep_layout``, the original
    formatting is preserved and only the repeated words and their leading whitespace are removed.

    Null or blank text has no runs and collapses to an empty string. Texts are never truncated and need about
    120 bytes of memory per word. Duplicate rows and rows with null ids each produce an output row. Other columns
    are ignored, and empty input returns an empty result.
    """
    if min_repeats < 2:
        raise ValueError("A run needs at least two periods.")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    min_length = max(min_length, min_repeats)
    search_fn = partial(
        _find_runs_in_block,
        min_length=min_length,
        min_repeats=min_repeats,
        keep_layout=keep_layout,
    )
    schema = f"doc_id bigint, n_words bigint, runs {_RUNS_TYPE}, collapsed string"
    return map_text_blocks(texts, search_fn, schema, _BLOCK_BYTES)


def summarise_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarise each ``find_runs`` row with its highest-exponent run and checksums of the runs and collapsed text.

    A run's exponent is its length divided by its period; ties go to the first run listed. The run columns are null
    if there are no runs. ``exponent_milli`` is the exponent in thousandths, rounded down.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", *map(run.getField, RUN_FIELDS)), F.lit("\n")
        ),
    )
    return doc_runs.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period AS exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


class _IntervalTree:
    """An LCP-interval tree over a block of texts. Each interval is a range of ranks in their suffix array."""

    def __init__(self, symbols: np.ndarray):
        suffix_array, ranks = build_suffix_array(symbols)
        by_rank = (
            suffix_array,
            symbols[suffix_array - 1],
            build_lcp_array(symbols, suffix_array),
        )
        self._places, self._left_words, self._depths, self._slots = map(
            memoryview, (*by_rank, ranks)
        )

    def runs(self, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
        """Return all runs as sorted (start, period, length) tuples."""
        periods: dict[tuple[int, int], int] = {}
        for root in self._roots(min_depth=min_length - min_length // min_repeats):
            for start, distance, depth in self._close_maximal_pairs(root, min_repeats):
                # A span also appears as a pair at multiples of its period, so keep the minimum distance.
                if (span := (start, depth + distance))[1] >= min_length:
                    periods[span] = min(distance, periods.get(span, distance))
        return sorted(
            (start, period, length) for (start, length), period in periods.items()
        )

    def _roots(self, min_depth: int) -> Iterator[range]:
        """Return the maximal intervals with depth at least ``min_depth`` and more than one distinct preceding word."""
        extends_interval = np.asarray(self._depths) >= min_depth
        left_words = np.asarray(self._left_words)
        bounds = np.flatnonzero(~extends_interval)
        changes = np.flatnonzero(
            extends_interval[1:-1] & (left_words[1:] != left_words[:-1])
        )
        left_diverse = np.unique(np.searchsorted(bounds, changes, side="right"))
        return map(
            range, bounds[left_diverse - 1].tolist(), bounds[left_diverse].tolist()
        )

    def _close_maximal_pairs(
        self, root: range, min_repeats: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, distance, depth) for maximal pairs that span at least ``min_repeats`` times their distance."""
        lists_by_start: dict[int, ClassLists] = {}
        for depth, small, large in self._merges(root):
            small_lists, large_lists = (
                lists_by_start.pop(child.start, None) or self._leaf(child.start)
                for child in (small, large)
            )
            max_distance = depth // (min_repeats - 1)
            for left_word, positions in small_lists.items():
                for position in positions:
                    for candidate in self._partners(
                        position, left_word, large, large_lists, max_distance
                    ):
                        if (distance := abs(candidate - position)) <= max_distance:
                            yield min(position, candidate), distance, depth
            for left_word, positions in small_lists.items():
                if (
                    merged_positions := large_lists.setdefault(left_word, positions)
                ) is not positions:
                    for position in positions:
                        insort(merged_positions, position)
            lists_by_start[min(small.start, large.start)] = large_lists

    def _merges(self, root: range) -> Iterator[tuple[int, range, range]]:
        """Yield (depth, smaller interval, larger interval) for each merge of adjacent intervals, bottom-up."""
        depths, start_stack = self._depths, array("q")
        for rank in root:
            start, end = rank, rank + 1
            while start_stack and depths[start] >= depths[end]:
                middle, start = start, start_stack.pop()
                left = range(start, middle)
                right = range(middle, end)
                yield (
                    (depths[middle], left, right)
                    if len(left) < len(right)
                    else (depths[middle], right, left)
                )
            start_stack.append(start)

    def _leaf(self, rank: int) -> ClassLists:
        return {self._left_words[rank]: array("q", [self._places[rank]])}

    def _partners(
        self,
        position: int,
        left_word: int,
        interval: range,
        position_lists: ClassLists,
        max_distance: int,
    ) -> Iterable[int]:
        """Return candidate positions in the interval that are near ``position`` and have a different preceding word.

        No occurrence lies between two that are one minimal period apart, so the nearest neighbours in each list suffice.
        If there are more lists than positions within ``max_distance``, those positions are scanned instead.
        """
        if len(position_lists) > 2 * max_distance:
            nearby_ranks = (
                rank
                for rank in self._slots[
                    max(position - max_distance, 0) : position + max_distance + 1
                ]
                if rank in interval
            )
            return [
                self._places[rank]
                for rank in nearby_ranks
                if self._left_words[rank] != left_word
            ]
        nearest = []
        for other_word, other_positions in position_lists.items():
            if other_word != left_word:
                insertion_point = bisect(other_positions, position)
                nearest += other_positions[
                    max(insertion_point - 1, 0) : insertion_point + 1
                ]
        return nearest


def _find_runs_in_block(
    docs: pa.Table, min_length: int, min_repeats: int, keep_layout: bool = False
) -> Iterator[dict]:
    tokens = pc.ascii_split_whitespace(docs["text"].combine_chunks())
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(docs)
    )

    # Give each text a disjoint symbol range and an end sentinel so that suffixes never match across texts.
    doc_offsets = lengths_to_offsets(doc_lengths + 1)
    codes = np.insert(
        words.dictionary_encode().indices.to_numpy(),
        lengths_to_offsets(doc_lengths)[1:],
        len(words),
    )
    symbols = (
        np.repeat(np.arange(len(docs)) * (len(words) + 1), doc_lengths + 1) + codes
    )
    block_runs = _IntervalTree(symbols).runs(min_length, min_repeats)
    starts, periods, lengths = np.array(block_runs, dtype=np.int64).reshape(-1, 3).T

    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    start_counts, end_counts = (
        np.bincount(starts - doc_indices + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    if keep_layout:
        collapsed = list(
            map(
                _remove_words,
                docs["text"].to_pylist(),
                np.split(keep_mask, lengths_to_offsets(doc_lengths)[1:-1]),
            )
        )
    else:
        retained_words = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[lengths_to_offsets(doc_lengths)].astype(
                np.int32
            ),
            words.filter(keep_mask),
        )
        collapsed = pc.binary_join(retained_words, " ")
    runs = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], lengths, periods], RUN_FIELDS
    )
    yield {
        "doc_id": docs["doc_id"],
        "n_words": doc_lengths,
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(starts, doc_offsets).astype(np.int32), runs
        ),
        "collapsed": collapsed,
    }


def _remove_words(text: str, kept: np.ndarray) -> str:
    if kept.all():
        return text
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    in_word = np.append(~np.isin(text_bytes, _WHITE_SPACE), False)
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    byte_mask = np.repeat(
        np.append(kept, True), np.diff(word_ends, prepend=0, append=len(text_bytes))
    )
    return text_bytes[byte_mask].tobytes().decode()
