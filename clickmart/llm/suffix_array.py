"""Suffix array construction by induced sorting (SA-IS) and longest common prefix (LCP) computation for one shard.

See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction" (2011), and Kärkkäinen,
Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A suffix is *S-type* if it sorts before the next
suffix in the text, and *L-type* otherwise. An S-type suffix preceded by an L-type one is *leftmost S-type* (LMS).
"""

from __future__ import annotations

import numpy as np

from clickmart.llm.arrays import offsets, ranges

_UNFILLED = -1
_WORD_BYTES = 8


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data``, in lexicographic order."""
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    return _sort_suffixes(text)[1:] if len(data) else np.empty(0, np.int64)


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """For each offset, return the LCP length of its suffix and the preceding suffix in ``suffix_array``.

    If both suffixes are preceded by the same byte, the value is one less than at the previous offset. Only the
    remaining (irreducible) pairs are compared directly.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    is_irreducible = (np.roll(data, 1) != data[predecessors - 1]) | (predecessors == 0)
    is_irreducible[:1] = True
    starts = np.flatnonzero(is_irreducible)
    ends = np.zeros(size, np.int64)
    ends[starts] = starts + _common_prefix_lengths(data, starts, predecessors[starts])
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must end with a unique 0 sentinel."""
    change_points = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(
            text[change_points] < text[change_points + 1],
            np.diff(change_points, prepend=-1),
        ),
        True,
    )
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(text, is_s_type)

    # Inducing from unsorted LMS suffixes sorts the LMS substrings. Their ranks form a text of at most half the size.
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    lms_order = lms_indices[
        sorter.run(lms_starts[np.argsort(text[lms_starts], kind="stable")])
    ]
    lms_order = lms_order[lms_order >= 0]
    lengths = np.diff(lms_starts, append=len(text) - 1) + 1
    ranks = _rank_substrings(text, lms_starts[lms_order], lengths[lms_order])
    if ranks[-1] + 1 == len(lms_starts):
        return sorter.run(lms_starts[lms_order])
    reduced_text = np.empty(len(lms_starts), np.min_scalar_type(-ranks[-1] - 1))
    reduced_text[lms_order] = ranks
    return sorter.run(lms_starts[_sort_suffixes(reduced_text)])


class _InducedSorter:
    """Induces the order of all suffixes of a text from its sorted LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        self._borders = offsets(np.bincount(text))
        l_type_counts = np.bincount(text[~is_s_type], minlength=len(self._borders) - 1)
        self._holds_larger = np.zeros(len(text), bool)
        self._holds_larger[ranges(self._borders[:-1], l_type_counts)] = True
        # For the L-type and S-type passes: the preceding suffix's first symbol if that pass induces it, otherwise -1.
        prev_symbols = np.roll(text, 1)
        prev_is_s_type = np.roll(is_s_type, 1)
        self._larger_before = np.where(prev_is_s_type, -1, prev_symbols)
        self._smaller_before = np.where(prev_is_s_type, prev_symbols, -1)
        self._smaller_before[0] = -1

    def run(self, lms_starts: np.ndarray) -> np.ndarray:
        # Slots left empty by the first pass hold suffix 0, which has no predecessor to induce.
        suffix_array = np.where(self._holds_larger, _UNFILLED, 0)
        symbols = self._text[lms_starts]
        suffix_array[
            self._borders[1:][symbols]
            - 1
            - _count_preceding_repeats(symbols[::-1])[::-1]
        ] = lms_starts
        _induce_suffixes(suffix_array, self._borders[:-1].copy(), self._larger_before)
        reversed_array = np.where(self._holds_larger, suffix_array, _UNFILLED)[
            ::-1
        ].copy()
        reversed_array[-1] = suffix_array[
            0
        ]  # the sentinel has no successor to be induced from
        _induce_suffixes(
            reversed_array, len(suffix_array) - self._borders[1:], self._smaller_before
        )
        return reversed_array[::-1]


def _induce_suffixes(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan ``suffix_array`` and insert each suffix's predecessor in the text at the head of its bucket.

    Suffixes are only written to unfilled slots, so all slots before the first unfilled one are processed as a batch.
    """
    cursor, lookahead = 0, 1024
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + lookahead]
        min_index = batch.argmin()
        if batch[min_index] == _UNFILLED:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        lookahead = 2 * len(batch) + 1024
        symbols = prev_symbols[batch]
        source_indices = np.flatnonzero(symbols >= 0)
        source_indices = source_indices[symbols[source_indices].argsort(kind="stable")]
        symbols = symbols[source_indices]
        slots = bucket_heads[symbols] + _count_preceding_repeats(symbols)
        suffix_array[slots] = batch[source_indices] - 1
        bucket_heads[symbols] = slots + 1


def _count_preceding_repeats(symbols: np.ndarray) -> np.ndarray:
    """Count the consecutive equal symbols immediately before each position."""
    positions = np.arange(len(symbols))
    run_starts = positions.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    return positions - np.maximum.accumulate(run_starts)


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    mismatches = (
        text[ranges(starts[same_length], lengths[same_length])]
        != text[ranges(starts[same_length + 1], lengths[same_length])]
    )
    differs[same_length] = np.logical_or.reduceat(
        mismatches, offsets(lengths[same_length])[:-1]
    )
    return offsets(differs)


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing one machine word at a time."""
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    pending = np.arange(len(left_starts))
    while len(pending):
        diff_bits = (
            words[left_starts[pending] + lengths[pending]]
            ^ words[right_starts[pending] + lengths[pending]]
        )
        lengths[pending] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        pending = pending[(diff_bits == 0) & (lengths[pending] < max_lengths[pending])]
    return np.minimum(lengths, max_lengths)
