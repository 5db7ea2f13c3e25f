"""Suffix array construction by Lyndon-prefix grouping (Baier, 2016), and detection of duplicate byte windows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from firmsift.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_MAX_BLOCK_BYTES = 32


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative integers in linear time, without recursion."""
    groups, prev_smaller = _group_by_lyndon_prefix(np.append(symbols + 1, 0))
    suffix_array = [len(symbols)] * len(groups)
    next_slot = list(range(len(groups)))
    # Suffixes in a group are ordered by what follows their Lyndon prefix. Each sorted suffix therefore induces the
    # positions of those whose prefix ends just before it: its left neighbor and that neighbor's `prev_smaller` chain.
    for sorted_suffix in suffix_array:
        suffix = sorted_suffix - 1
        while suffix >= 0 and (group := groups[suffix]) >= 0:
            suffix_array[next_slot[group]] = suffix
            next_slot[group] += 1
            groups[suffix] = -1
            suffix = prev_smaller[suffix]
    return np.array(suffix_array[1:], np.int64)


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start positions in `data` of duplicate `width`-byte windows. Windows never span texts.

    Matching windows must start at the same offset from their texts' `anchors`. Texts are split into blocks aligned on
    the anchors, so the suffix array can treat each block as one symbol and index only block-aligned suffixes.
    """
    block_size = min(_MAX_BLOCK_BYTES, max(1, width // 4))
    lengths = np.diff(offsets)
    left_padding = -anchors % block_size
    block_offsets = lengths_to_offsets(-(-(left_padding + lengths) // block_size))
    starts = block_offsets[:-1] * block_size + left_padding
    padded = np.zeros(
        (block_offsets[-1] + width // block_size + 2) * block_size, np.uint8
    )
    padded[concat_ranges(starts, lengths)] = data

    symbols = np.unique(padded.view(f"S{block_size}"), return_inverse=True)[1]
    suffixes = build_suffix_array(symbols)
    suffixes = suffixes[suffixes < block_offsets[-1]]
    lcp = _common_prefix_lengths(
        padded.reshape(-1, block_size), symbols, suffixes, width
    )
    matches_previous = lcp > width - block_size
    is_candidate = matches_previous | np.roll(matches_previous, -1)
    suffixes = suffixes[is_candidate]
    lcp = lcp[is_candidate]
    text_idx = parent_indices(block_offsets)[suffixes]
    positions = suffixes * block_size - starts[text_idx]
    max_start = lengths[text_idx] - width

    # Each window starts `shift` bytes before a sorted suffix. Two windows match if those leading bytes are equal and
    # their suffixes are in the same LCP interval, with a common prefix covering the rest of the window.
    is_repeated = np.zeros(len(data), bool)
    prefix_ids = np.zeros(len(suffixes), np.int64)
    for shift in range(block_size):
        valid_idx = np.flatnonzero(
            (shift <= positions) & (positions - shift <= max_start)
        )
        window_keys = np.cumsum(lcp < width - shift) * len(suffixes) + prefix_ids
        repeated_idx = valid_idx[
            pd.Series(window_keys[valid_idx]).duplicated(keep=False)
        ]
        is_repeated[
            offsets[text_idx[repeated_idx]] + positions[repeated_idx] - shift
        ] = True
        prefix_ids = pd.factorize(
            prefix_ids << 8 | padded[suffixes * block_size - shift - 1]
        )[0]
    return np.flatnonzero(is_repeated)


def _group_by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return, for each suffix, its group's start index in the suffix array and the nearest preceding smaller suffix."""
    groups = lengths_to_offsets(np.bincount(text))[text].tolist()
    group_sizes = np.bincount(groups, minlength=len(text)).tolist()
    prev_smaller = [-1] * len(text)
    members = defaultdict(list)
    for suffix, group in enumerate(groups):
        members[group].append(suffix)

    for current_group in reversed(range(len(text))):
        if not group_sizes[current_group]:
            continue
        parents = []
        for suffix in members.pop(current_group):
            if groups[suffix] == current_group:
                candidate = suffix - 1
                while candidate >= 0 and groups[candidate] >= current_group:
                    candidate = prev_smaller[candidate]
                prev_smaller[suffix] = candidate
                if candidate >= 0:
                    parents.append(candidate)
        # Each child extends its parent's prefix by this group's, so the parent moves to a new group above its old one.
        for old_group, moved_suffixes in _group_parents_by_frequency(parents, groups):
            group_sizes[old_group] -= len(moved_suffixes)
            new_group = old_group + group_sizes[old_group]
            group_sizes[new_group], members[new_group] = (
                len(moved_suffixes),
                moved_suffixes,
            )
            for suffix in moved_suffixes:
                groups[suffix] = new_group
    return groups, prev_smaller


def _group_parents_by_frequency(
    parents: list[int], groups: list[int]
) -> list[tuple[int, list[int]]]:
    """Bucket parents by occurrence count and group, returning `(group, parents)` pairs by descending count."""
    if len(parents) == 1:
        return [(groups[parents[0]], parents)]
    by_count = defaultdict(lambda: defaultdict(list))
    for parent, count in Counter(parents).items():
        by_count[count][groups[parent]].append(parent)
    return [
        bucket
        for count in sorted(by_count, reverse=True)
        for bucket in by_count[count].items()
    ]


def _common_prefix_lengths(
    blocks: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, exact up to `limit` bytes."""
    lcp = np.zeros(len(suffixes), np.int64)
    active_idx = np.arange(1, len(suffixes))
    for step in range(-(-limit // blocks.shape[1])):
        a = suffixes[active_idx - 1] + step
        b = suffixes[active_idx] + step
        is_mismatch = symbols[a] != symbols[b]
        lcp[active_idx[is_mismatch]] += (
            blocks[a[is_mismatch]] != blocks[b[is_mismatch]]
        ).argmax(axis=1)
        active_idx = active_idx[~is_mismatch]
        lcp[active_idx] += blocks.shape[1]
    return lcp
