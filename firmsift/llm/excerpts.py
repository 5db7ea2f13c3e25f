"""Split texts into overlapping excerpts so that identical windows always fall in excerpts with the same anchor.

A window's anchor is its minimizer: the leftmost substring of a given size with the smallest hash, which depends only
on the window's content. Adjacent windows usually share an anchor, and an excerpt spans all the windows that share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from firmsift.llm.arrays import RangeHasher, raw_bytes, run_starts
from firmsift.llm.tasks import rebatch_by_bytes

EXCERPT_SCHEMA = "start int, length int, reach int, copies int, anchor_at int, anchor bigint, digest binary"
_WINDOWS_PER_BATCH = 1 << 15


def list_excerpts(
    width: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each row's `data` into excerpts and yield them with the row's `key` and the `EXCERPT_SCHEMA` columns.

    Every window belongs to exactly one excerpt. `start` is a byte offset into the text and `anchor_at` is an offset
    into the excerpt. Periodic text repeats the same excerpt; such a run is collapsed into one row, where `copies` is
    the run length and `reach` is the run's end offset in the text.
    """
    for batch in rebatch_by_bytes(batches, "data"):
        data, offsets = raw_bytes(batch["data"])
        if len(data) < width:
            continue
        first_window, anchor_pos, anchor_hash = _select_anchors(
            data, width, anchor_size
        )
        text_index = np.searchsorted(offsets, anchor_pos, side="right") - 1
        start = np.maximum(first_window, offsets[text_index])
        end = np.minimum(
            np.append(first_window[1:] - 1 + width, len(data)), offsets[text_index + 1]
        )
        has_full_window = end - start >= width
        text_index, start, end, anchor_pos, anchor_hash = (
            column[has_full_window]
            for column in (text_index, start, end, anchor_pos, anchor_hash)
        )

        view = memoryview(data)
        digests = np.array(
            [xxh3_128_digest(view[a:b]) for a, b in zip(start.tolist(), end.tolist())],
            object,
        )
        first_in_run = run_starts(text_index, digests)
        run_lengths = np.diff(first_in_run, append=len(text_index))
        text_start = offsets[text_index[first_in_run]]
        int_columns = {
            "start": start[first_in_run] - text_start,
            "length": (end - start)[first_in_run],
            "reach": end[first_in_run + run_lengths - 1] - text_start,
            "copies": run_lengths,
            "anchor_at": (anchor_pos - start)[first_in_run],
        }
        yield pa.record_batch(
            {"key": batch["key"].take(text_index[first_in_run])}
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
            | {
                "anchor": anchor_hash[first_in_run].view(np.int64),
                "digest": pa.array(digests[first_in_run], pa.binary()),
            }
        )


def _select_anchors(data: np.ndarray, width: int, anchor_size: int) -> list[np.ndarray]:
    """Return the first window, anchor position and anchor hash for each run of windows that share an anchor."""
    n_candidates = width - anchor_size + 1
    chunk_results = []
    position_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + width).bit_length()) - 1)
    for chunk_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + width - 1]
        hashes = RangeHasher(chunk).of(slice(-anchor_size), slice(anchor_size, None))
        # Pack the position into the low bits so that a window's minimum hash also gives its location.
        window_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            span = span + step
        first_window = run_starts(window_min)
        anchor_pos = (window_min[first_window] & position_mask).astype(np.int64)
        chunk_results.append(
            (chunk_start + first_window, chunk_start + anchor_pos, hashes[anchor_pos])
        )
    columns = [np.concatenate(column) for column in zip(*chunk_results)]
    first_in_run = run_starts(columns[1])
    return [column[first_in_run] for column in columns]
