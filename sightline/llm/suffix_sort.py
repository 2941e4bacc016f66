"""NumPy routines for substring deduplication: splitting strings into runs of windows and sorting their suffixes."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

DIGIT_BYTES = 8
# Small enough for a batch's hashes to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 14
# In periodic text an anchor can repeat indefinitely, so runs are also split at multiples of this length.
_MAX_RUN_LENGTH = 1 << 12
# Odd multipliers with well-mixed bits.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``anchor_places`` counts the anchor's positions in each run."""

    string: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_places: np.ndarray


def _view_as_digits(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a uint64 view of the eight bytes starting at each offset."""
    return np.ndarray(
        len(data) - DIGIT_BYTES + 1, f"{byte_order}u8", data, strides=(1,)
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window values of size ``width`` into values of size ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed


def compute_ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes starting at each offset."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    return _widen_windows(
        _view_as_digits(data, "<") * _HASH_MULTIPLIERS[1],
        DIGIT_BYTES,
        size,
        _combine_hashes,
    )


def _compute_anchor_penalties(
    data: np.ndarray, anchor_width: int, common_hashes: np.ndarray
) -> np.ndarray:
    """Score each candidate anchor: 0 if exactly one of its prefix and suffix is common, 2 if both are, else 1."""
    affix_hashes = compute_ngram_hashes(data, anchor_width - 1)
    is_common = (
        common_hashes.take(np.searchsorted(common_hashes, affix_hashes), mode="clip")
        == affix_hashes
    )
    return np.where(is_common[:-1] == is_common[1:], 1 + is_common[1:], 0).astype(
        np.uint64
    )


def _find_anchor_changes(
    data: np.ndarray, width: int, anchor_width: int, common_hashes: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return the offsets of windows whose anchor position differs from the previous window's, and the anchor hashes."""
    position_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + width).bit_length() - 1)
    all_positions = np.arange(_WINDOWS_PER_BATCH + width, dtype=np.uint64)
    change_offsets = []
    anchors = []
    last_position = -1
    for batch_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1]
        ranks = hashes = compute_ngram_hashes(batch, anchor_width)
        if len(common_hashes):
            ranks = _compute_anchor_penalties(
                batch, anchor_width, common_hashes
            ) << np.uint64(62) | hashes >> np.uint64(2)
        sort_keys = ranks & ~position_mask | all_positions[: len(hashes)]
        positions = (
            _widen_windows(sort_keys, 1, width - anchor_width + 1, np.minimum)
            & position_mask
        ).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(positions, prepend=last_position - batch_start) != 0
        )
        change_offsets.append(batch_start + change_indices)
        anchors.append(hashes[positions[change_indices]])
        last_position = batch_start + positions[-1]
    return np.concatenate(change_offsets), np.concatenate(anchors).view(np.int64)


def split_into_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    width: int,
    anchor_width: int,
    common_hashes: Sequence[int] = (),
) -> AnchorRuns:
    """Split each string's windows into runs that share an anchor. Strings must be at least ``width`` bytes long.

    A window's anchor is its minimizer: the leftmost substring of ``anchor_width`` bytes with the smallest hash (Roberts
    et al., 2004), so equal windows have equal anchors. A string's runs do not depend on the adjacent strings.

    ``common_hashes`` holds sorted hashes of substrings one byte shorter than an anchor. Anchors that diverge from those
    by one byte take priority, so the windows around an edit, or the end of a shared passage, stay in one run.
    """
    change_offsets, anchors = _find_anchor_changes(
        data, width, anchor_width, common_hashes
    )
    starts = np.sort(np.concatenate([change_offsets, offsets[:-1]]))
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[string_ids + 1] - width + 1
        )
        - starts
    )
    starts = starts[window_counts > 0]
    string_ids = string_ids[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    anchor_hashes = anchors[np.searchsorted(change_offsets, starts, "right") - 1]
    local_starts = starts - offsets[string_ids]
    is_boundary = (
        (np.diff(string_ids) != 0)
        | (np.diff(anchor_hashes) != 0)
        | (np.diff(local_starts // _MAX_RUN_LENGTH) != 0)
    )
    run_starts = np.flatnonzero(np.append(True, is_boundary))
    return AnchorRuns(
        string_ids[run_starts],
        local_starts[run_starts],
        np.add.reduceat(window_counts, run_starts),
        anchor_hashes[run_starts],
        np.diff(run_starts, append=len(local_starts)),
    )


def find_unique_windows(
    data: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    width: int,
    with_witnesses: bool = False,
) -> np.ndarray:
    """Return the ``suffixes`` of ``data`` whose first ``width`` bytes are unique in their bucket, in ascending order.

    This is a most-significant-digit radix sort that stops at depth ``width``. Each pass sorts every group by
    its next digit and splits it where digits differ. Singleton groups need no further passes, and the
    groups left at the end are exactly the repeated windows. The suffixes of a bucket must be contiguous.
    ``with_witnesses`` also returns the first two of each such group, which is enough to show that it is repeated.
    """
    digits = _view_as_digits(data, ">")
    is_group_start = np.append(True, buckets[1:] != buckets[:-1])
    unique_suffixes = []
    for depth in range(0, width, DIGIT_BYTES):
        digit = digits[min(depth, width - DIGIT_BYTES) :][suffixes].astype(np.uint64)
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][(digit[1:] != digit[:-1]) & ~is_group_start[1:]]] = (
            True
        )
        unsorted = np.flatnonzero(needs_sort[group_ids])
        order = unsorted[np.lexsort((digit[unsorted], group_ids[unsorted]))]
        suffixes[unsorted], digit[unsorted] = suffixes[order], digit[order]
        is_group_start[1:] |= digit[1:] != digit[:-1]
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        unique_suffixes.append(suffixes[is_singleton])
        suffixes = suffixes[~is_singleton]
        is_group_start = is_group_start[~is_singleton]
        if not len(suffixes):
            break
    if with_witnesses:
        unique_suffixes.append(suffixes[is_group_start | np.roll(is_group_start, 1)])
    return np.sort(np.concatenate(unique_suffixes))
