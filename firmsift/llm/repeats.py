"""Exact substring deduplication with suffix arrays: remove every passage that occurs more than once in a corpus.

A global suffix array would not fit in one task. Identical windows share an anchor, so the corpus is instead
partitioned into small, independent groups of excerpts. The first shuffle moves only hashes, and excerpts with a unique
anchor are dropped because they cannot match. The remaining excerpts' bytes are grouped by anchor, and a suffix array
finds the duplicate windows. At most two copies of each excerpt are sorted; the results are joined back to the other
copies by hash.

Skewed anchors with too many distinct excerpts are split by reprocessing those excerpts with a longer anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import named_struct
from firmsift.functions.text import null_to_empty
from firmsift.llm import excerpts
from firmsift.llm.arrays import batch_slices, raw_bytes, run_starts
from firmsift.llm.suffix_array import find_repeated_windows
from firmsift.llm.tasks import row_udf
from firmsift.operators.joins import KeyFilter, lookup_join
from firmsift.sources.scratch import stage_to_parquet

PASSAGE_BYTES = 250  # About 50 short words

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())])
_BYTES_PER_SUFFIX_ARRAY = 256 * 1024


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    max_group: int = 4096,
) -> DataFrame:
    """Find and remove substrings of `text` that are at least `min_bytes` long and occur more than once in the corpus.

    Adds or replaces two columns: `spans`, the maximal duplicate byte ranges [`start`, `end`), and `kept`, the remaining
    bytes. All occurrences are removed, including overlapping ones within a document, and matches never span documents.
    With `whole_characters`, spans are expanded to character boundaries so that `kept` is valid UTF-8. `max_group`
    limits the distinct excerpts a task sorts per anchor and does not affect the result.

    A null text is treated as empty, long texts are searched in full, and empty input returns no rows. Each row is a
    separate document regardless of `doc_id` (even null), so duplicate rows match each other and both are emptied.
    """
    if min_bytes < 1 or max_group < 1:
        raise ValueError("min_bytes and max_group must be positive")
    data = null_to_empty("text").cast("binary")
    # The checksum distinguishes different texts with the same id, and the struct makes the join key null-safe.
    join_key = named_struct(doc_id=F.col("doc_id"), checksum=F.xxhash64(data))
    texts = documents.select(join_key.alias("key"), data.alias("data"))
    spans = _find_repeated_spans(texts, min_bytes, _anchor_sizes(min_bytes), max_group)
    doc_spans = stage_to_parquet(
        spans.groupBy("key").agg(
            F.sort_array(F.collect_set(F.array("start", "end"))).alias("found")
        )
    )

    # Use the spans as the hash join's build side to avoid sorting the texts and let Spark split skewed partitions.
    joined = documents.join(
        doc_spans.hint("shuffle_hash"), join_key == doc_spans["key"], "left"
    )
    result = row_udf(
        partial(_remove_spans, whole_characters), _RESULT_TYPE, data, doc_spans["found"]
    )
    return joined.withColumns({name: result[name] for name in _RESULT_TYPE.names}).drop(
        doc_spans["key"], doc_spans["found"]
    )


def _anchor_sizes(width: int) -> list[int]:
    """Return increasing anchor sizes up to the full window width, where excerpts sharing an anchor are identical."""
    return sorted({-(-width // 3), width - width // 8, width - width // 64, width})


def _find_repeated_spans(
    texts: DataFrame, width: int, anchor_sizes: list[int], max_group: int
) -> DataFrame:
    """Return possibly overlapping (`key`, `start`, `end`) spans that cover the duplicate windows in `data`."""
    anchor_size, *longer_sizes = anchor_sizes
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    all_excerpts = texts.mapInArrow(
        partial(excerpts.list_excerpts, width, anchor_size),
        f"{key_ddl}, {excerpts.EXCERPT_SCHEMA}",
    )
    candidates = _filter_shared_anchors(stage_to_parquet(all_excerpts))
    deduplicated = candidates.groupBy("anchor", "digest").agg(
        F.expr("int(least(sum(copies), 2)) AS n_sorted"),
        F.min(F.struct("key", "start", "length", "anchor_at")).alias("first"),
    )
    deduplicated = stage_to_parquet(
        deduplicated.select("anchor", "digest", "n_sorted", "first.*")
    )
    group_sizes = deduplicated.groupBy("anchor").agg(F.count("*").alias("size"))
    with_bytes = stage_to_parquet(
        _with_excerpt_bytes(
            lookup_join(deduplicated, group_sizes, "anchor", "inner"), texts
        )
    )

    is_skewed = (F.col("size") > max_group) & F.lit(bool(longer_sizes))
    excerpt_set = F.collect_set(
        F.struct("digest", "n_sorted", "anchor_at", "data")
    ).alias("excerpts")
    anchor_groups = with_bytes.filter(~is_skewed).groupBy("anchor").agg(excerpt_set)
    matches = anchor_groups.mapInArrow(
        partial(_match_excerpts, width), "digest binary, from_byte int, to_byte int"
    )
    if not (skewed := with_bytes.filter(is_skewed)).isEmpty():
        skewed_texts = skewed.dropDuplicates(["digest"]).select(
            "digest", F.explode(F.array_repeat("data", "n_sorted"))
        )
        matches = matches.union(
            _find_repeated_spans(
                stage_to_parquet(skewed_texts.toDF("key", "data")),
                width,
                longer_sizes,
                max_group,
            )
        )
    matched_candidates = lookup_join(candidates, matches, "digest", "inner")
    return matched_candidates.selectExpr(
        "key", "start + from_byte AS start", "reach - length + to_byte AS end"
    )


def _filter_shared_anchors(df: DataFrame) -> DataFrame:
    shared_anchors = (
        df.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("anchor")
    )
    return stage_to_parquet(
        lookup_join(df, shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")
    )


def _with_excerpt_bytes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate excerpt's bytes as `data`. Only the referenced texts are shuffled, once each."""
    fields = "start", "length", "anchor_at", "anchor", "size", "digest", "n_sorted"

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_excerpts, doc_idx = (
                batch["wanted"].flatten(),
                batch["wanted"].value_parent_indices(),
            )
            data, offsets = raw_bytes(batch["data"])
            starts = offsets[doc_idx] + flat_excerpts.field("start").to_numpy()
            slices = [
                data[a:b].tobytes()
                for a, b in zip(
                    starts, starts + flat_excerpts.field("length").to_numpy()
                )
            ]
            columns = [
                batch["key"].take(doc_idx),
                *flat_excerpts.flatten(),
                pa.array(slices, pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", *fields, "data"])

    doc_excerpts = stage_to_parquet(
        candidates.groupBy("key").agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    )
    key_hash = F.xxhash64("key").alias("key_hash")
    texts = KeyFilter(doc_excerpts.select(key_hash), "key_hash").narrow(
        texts.select("key", "data", key_hash)
    )
    schema = candidates.select(
        "key", *fields, F.lit(None).cast("binary").alias("data")
    ).schema.toNullable()
    return texts.join(doc_excerpts.hint("shuffle_hash"), "key").mapInArrow(
        extract_bytes, schema
    )


def _match_excerpts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive duplicate windows in groups of excerpts. Small groups share one suffix array."""
    for batch in batches:
        for batch_slice in batch_slices(
            batch["excerpts"].value_lengths().to_numpy(),
            max(1, _BYTES_PER_SUFFIX_ARRAY // width),
        ):
            flat_excerpts = batch["excerpts"][batch_slice].flatten()
            digest, _, anchor_offsets, data = flat_excerpts.take(
                np.arange(len(flat_excerpts)).repeat(flat_excerpts.field("n_sorted"))
            ).flatten()
            data, offsets = raw_bytes(data)
            window_starts = find_repeated_windows(
                data, offsets, anchor_offsets.to_numpy(), width
            )
            excerpt_idx = np.searchsorted(offsets, window_starts, side="right") - 1
            run_start_idx = run_starts(
                excerpt_idx, window_starts - np.arange(len(window_starts))
            )
            starts = window_starts[run_start_idx] - offsets[excerpt_idx[run_start_idx]]
            ends = (
                starts + np.diff(run_start_idx, append=len(window_starts)) - 1 + width
            )
            columns = (
                digest.take(excerpt_idx[run_start_idx]),
                starts.astype(np.int32),
                ends.astype(np.int32),
            )
            yield pa.record_batch(list(columns), ["digest", "from_byte", "to_byte"])


def _remove_spans(
    whole_characters: bool, data: bytes, found: list[list[int]] | None
) -> tuple[list[tuple], bytes]:
    """Merge the sorted spans in `found`, and return them along with the remaining bytes of `data`."""
    spans = []
    for start, end in found or ():
        while whole_characters and start > 0 and data[start] >> 6 == 0b10:
            start -= 1
        while whole_characters and end < len(data) and data[end] >> 6 == 0b10:
            end += 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return spans, b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
