"""Pack documents into training sequences using online sum-of-squares bin packing (Csirik et al., 2006).

A histogram tracks the number of open bins at each fill level. Each document is assigned to the level that minimizes
the sum of squared counts, which keeps bins available for any document length that may follow.
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmsift.llm.tables import get_tokenizer_path
from firmsift.llm.tasks import rebatch_by_bytes, sanitize_utf8
from firmsift.llm.tokens import Encoder

CONTEXT_LENGTH = 2048
_BYTES_PER_ID = 4
_TEXT_BYTES_PER_BATCH = 6 * 1024**2
_INTEGER_COLUMNS = "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Chunk(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Chunk, Chunk]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(
            start=self.start + len(head.ids), ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 1,
    max_padding: float = 0.005,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and pack the token ids into sequences of at most `window` tokens.

    Returns one row per chunk: `doc_id`, the chunk's `start` and `length` within the document's `doc_tokens` tokens,
    its `offset` in sequence `sequence_id`, and its `ids` encoded as little-endian uint32.

    Partitions are packed independently in `doc_id` order, so there is no shuffle and task retries are deterministic.
    Long documents are split at multiples of `window`. All open bins are closed at the end of a partition, and the
    fullest is closed whenever `max_open` bins are open. If the padding ratio would exceed `max_padding`, tokens from
    the emptiest bins are moved to fill the others.

    A null or empty text yields only `eos_id`. Duplicate rows are all packed, ties on `doc_id` are ordered by text, and
    a null `doc_id` is preserved. Empty input returns no rows, and other columns are ignored.
    """
    if window < 1 or max_open < 1:
        raise ValueError("window and max_open must be positive")
    tokenizer_json = Path(
        tokenizer_path or get_tokenizer_path("word_bpe_49k.json")
    ).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        packer = SumOfSquaresPacker(window, max_padding, max_open)
        sequence_counter = itertools.count()
        partition_id = 0
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            sequences = []
            partition_id = batch["partition"][0].as_py()
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                sequences += packer.add(
                    Chunk(doc_id, len(ids) + 1, 0, np.append(ids, np.uint32(eos_id)))
                )
            yield _to_record_batch(sequences, partition_id, sequence_counter)
        yield _to_record_batch(packer.close_all(), partition_id, sequence_counter)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_CHUNK_SCHEMA))


def assemble_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `window` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        window * _BYTES_PER_ID,
        F.lit(pad_id.to_bytes(_BYTES_PER_ID, "little")),
    )
    sequences = (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .withColumn("ids", padded_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


class SumOfSquaresPacker:
    """Online bin packer that accepts one document at a time and returns each closed bin as a list of chunks."""

    def __init__(self, window: int, max_padding: float, max_open: int) -> None:
        self._window = window
        self._max_padding = max_padding
        self._max_open = max_open
        self._start_afresh()

    def add(self, chunk: Chunk) -> list[list[Chunk]]:
        closed_bins = []
        self._n_tokens += len(chunk.ids)
        while len(chunk.ids) > self._window:
            head, chunk = chunk.cut(self._window)
            closed_bins.append([head])

        level = self.best_level(len(chunk.ids))
        # Copy the slice so an open bin doesn't keep a long document's entire array in memory.
        chunks = [*self._take(level), chunk._replace(ids=chunk.ids.copy())]
        if level + len(chunk.ids) == self._window:
            return [*closed_bins, chunks]
        self._put(chunks, level + len(chunk.ids))
        return (
            [*closed_bins, self._close_fullest()]
            if self.counts.sum() >= self._max_open
            else closed_bins
        )

    def best_level(self, length: int) -> int:
        """Return the fill level of the best bin for `length` tokens, or 0 for a new bin. Ties go to the fullest."""
        candidate_counts = self.counts[: self._window - length + 1]
        cost_delta = np.where(candidate_counts > 0, 1 - 2 * candidate_counts, np.inf)
        cost_delta[0] = 0
        # Full bins leave the histogram, so the highest candidate level adds no cost.
        cost_delta[:-1] += 2 * self.counts[length:] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def close_all(self) -> list[list[Chunk]]:
        """Close all open bins, merging the emptiest into the next emptiest while padding exceeds the budget."""
        open_bins = deque(itertools.chain.from_iterable(self._open))
        closed_bins = []
        padding = self._padding + sum(map(self._room, open_bins))
        while len(open_bins) > 1 and padding > self._max_padding * self._n_tokens:
            source, target = open_bins[0], open_bins[1]
            self._pour(source, target)
            if not self._room(target):
                closed_bins.append(target)
                del open_bins[1]
            if not source:
                open_bins.popleft()
                padding -= self._window
        self._start_afresh()
        return [*closed_bins, *open_bins]

    def _close_fullest(self) -> list[Chunk]:
        target = self._take(np.flatnonzero(self.counts)[-1])
        # Reserve one window of the padding budget for the final bin.
        padding_budget = max(
            0, self._max_padding * self._n_tokens - self._padding - self._window
        )
        while self.counts.any() and self._room(target) > padding_budget:
            source = self._take(np.flatnonzero(self.counts)[0])
            self._pour(source, target)
            self._put(source, self._window - self._room(source))
        self._padding += self._room(target)
        return target

    def _pour(self, source: list[Chunk], target: list[Chunk]) -> None:
        """Move as many tokens as fit from the last chunk of `source` into `target`."""
        head, remainder = source.pop().cut(self._room(target))
        target.append(head)
        if len(remainder.ids):
            source.append(remainder)

    def _start_afresh(self) -> None:
        self.counts = np.zeros(self._window, np.int64)
        self._open = [[] for _ in range(self._window)]
        self._n_tokens = self._padding = 0

    def _put(self, chunks: list[Chunk], level: int) -> None:
        if level:
            self._open[level].append(chunks)
            self.counts[level] += 1

    def _take(self, level: int) -> list[Chunk]:
        if not level:
            return []
        self.counts[level] -= 1
        return self._open[level].pop()

    def _room(self, chunks: list[Chunk]) -> int:
        return self._window - sum(len(chunk.ids) for chunk in chunks)


def _to_record_batch(
    sequences: list[list[Chunk]], partition_id: int, counter: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for chunks, sequence_no in zip(sequences, counter):
        sequence_id = partition_id << 32 | sequence_no
        offset = 0
        for doc_id, doc_tokens, start, ids in chunks:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.astype("<u4").tobytes(),
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHUNK_SCHEMA)))
