"""Suffix array and longest common prefix (LCP) array construction for a block of texts.

The input is a concatenation of integer-encoded texts, each terminated by a unique sentinel symbol.
"""

import numpy as np

from pitchframe.llm.arrays import find_run_offsets

_COMPARISONS_AT_ONCE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, the rank of the suffix at each position.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass (Larsson and Sadakane,
    "Faster Suffix Sorting", 2007).
    """
    order = np.argsort(symbols)
    keys = symbols[order]
    unresolved = np.arange(len(order))
    ranks = np.empty_like(order)
    prefix_length = 1
    while len(unresolved):
        offsets = find_run_offsets(keys)
        sizes = np.diff(offsets)
        ranks[order[unresolved]] = np.repeat(unresolved[offsets[:-1]], sizes)
        unresolved = unresolved[np.repeat(sizes > 1, sizes)]
        tied = order[unresolved]
        keys = ranks[tied] * len(order) + ranks[tied + prefix_length]
        key_order = np.argsort(keys)
        order[unresolved], keys, prefix_length = (
            tied[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order, ranks


def build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, followed by a trailing 0.

    Only adjacent suffixes preceded by different symbols are compared. For other pairs, the common prefix ends
    at the same position as that of the pair one symbol earlier in the text (Kärkkäinen, Manzini and Puglisi,
    "Permuted Longest-Common-Prefix Array", 2009).
    """
    predecessors = np.empty_like(order)
    prev_symbols = np.roll(symbols, 1)
    predecessors[order] = np.roll(order, 1)
    needs_comparison = (symbols == symbols[predecessors]) & (
        prev_symbols != prev_symbols[predecessors]
    )
    needs_comparison[order[:1]] = False
    starts = np.flatnonzero(needs_comparison)
    ends = np.arange(len(order))
    ends[starts] += 1 + _common_prefix_lengths(
        symbols, starts + 1, predecessors[starts] + 1
    )
    return np.append(np.maximum.accumulate(ends)[order] - order, 0)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, width = (
        np.zeros_like(left),
        np.flatnonzero(symbols[left] == symbols[right]),
        2,
    )
    while len(active):
        width = max(1, min(2 * width, _COMPARISONS_AT_ONCE // len(active)))
        offsets = lengths[active, None] + np.arange(width)
        mismatches = np.not_equal(
            *(
                symbols.take(starts[active, None] + offsets, mode="clip")
                for starts in (left, right)
            )
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
    return lengths
