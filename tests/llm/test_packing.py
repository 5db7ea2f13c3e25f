"""Tests for sequence packing: token ID round trips, the sum-of-squares heuristic, and padding."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmsift.llm import queries
from firmsift.llm.packing import (
    Chunk,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from firmsift.llm.tables import get_tokenizer_path
from firmsift.llm.tokens import Encoder
from tests.llm.plain import generate_sentence
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    inject_task_failure,
    read_dataset_rows,
)
from tests.plain.text import group_rows


def encode_texts(texts, tokenizer_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces):
    lengths = []
    for sequence in group_rows(pieces, "sequence_id").values():
        lengths.append(0)
        for piece in sorted(sequence, key=lambda piece: piece.offset):
            assert piece.offset == lengths[-1] and piece.length > 0
            lengths[-1] += piece.length
    return lengths


def test_packs_each_sample_token_once_with_low_padding(spark, sample):
    rows = read_dataset_rows(sample, "documents")
    pieces = queries.packed_pieces(spark, sample.folder).collect()
    pieces_by_doc_id = group_rows(pieces, "doc_id")
    for row, token_ids in zip(rows, encode_texts([row["text"] for row in rows])):
        token_ids = np.array([*token_ids, 1], "<u4")
        position = 0
        for piece in sorted(pieces_by_doc_id[row["doc_id"]]):
            assert (piece.start, piece.doc_tokens) == (position, len(token_ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start : position])
        assert position == len(token_ids)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)


def test_edge_case_and_duplicate_rows_round_trip_through_padded_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, generate_sentence(0, 30_000), "twice", "twice", "no id"]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    pieces_df = pack_documents(make_documents(spark, texts, doc_ids), window=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df, 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64}

    def extract_tokens(piece):
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        return [
            (str(piece.doc_id), *token)
            for token in enumerate(ids.tolist(), piece.start)
        ]

    expected = [
        (str(doc_id), *token)
        for doc_id, ids in zip(doc_ids, encode_texts(texts))
        for token in enumerate([*ids, 1])
    ]
    assert sorted(
        token for piece in pieces_df.collect() for token in extract_tokens(piece)
    ) == sorted(expected)
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_packing_is_deterministic_under_task_retries_and_coalesce(spark):
    docs_df = make_documents(
        spark, [generate_sentence(seed, seed) for seed in range(60)]
    ).select("doc_id", "text")
    retried_df = pack_documents(inject_task_failure(docs_df), window=64).coalesce(1)
    assert sorted(retried_df.collect()) == sorted(
        pack_documents(docs_df, window=64).collect()
    )


def test_each_placement_minimizes_sum_of_squares():
    packer = SumOfSquaresPacker(20, max_padding=1, max_open=10**6)
    rng = random.Random(0)
    for length in rng.choices([3, 4, 7, 11, 12, 20], k=2000):
        candidates = []
        for level in (
            level for level in range(21 - length) if level == 0 or packer.counts[level]
        ):
            counts = [*packer.counts, 0]
            counts[level] -= 1
            counts[level + length] += 1
            candidates.append(
                (sum(count**2 for count in counts[1:-1]), -level, counts[1:-1])
            )
        packer.add(Chunk(0, length, 0, np.zeros(length)))
        assert packer.counts[1:].tolist() == min(candidates)[2]


def test_level_counts_stay_consistent_when_max_open_is_reached():
    packer = SumOfSquaresPacker(100, max_padding=1, max_open=10)
    closed_windows = [
        packer.add(Chunk(length, length, 0, np.zeros(length)))
        for length in range(70, 50, -1)
    ]
    assert [piece.doc_id for windows in closed_windows for [piece] in windows] == list(
        range(70, 59, -1)
    )
    assert np.flatnonzero(packer.counts).tolist() == list(range(51, 60))


def test_open_windows_and_padding_stay_bounded_for_worst_case_lengths():
    packer, closed_windows = SumOfSquaresPacker(100, max_padding=0.01, max_open=200), []
    for _ in range(1000):
        closed_windows += packer.add(Chunk(0, 51, 0, np.zeros(51)))
        assert packer.counts.sum() < 200
    lengths = [
        sum(len(piece.ids) for piece in pieces)
        for pieces in closed_windows + packer.close_all()
    ]
    assert sum(lengths) == 51_000 and max(lengths) == 100 and len(lengths) <= 515


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_with_word_cache_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr("firmsift.llm.tokens._MAX_KNOWN_WORDS", 2000)
    rng = random.Random(0)
    encoder = Encoder(Tokenizer.from_file(get_tokenizer_path(name)).to_str())
    fragments = [*"abΣé'sİ1.  \n\r\t\x0b\x1c\x85\u00a0\u0301\u2028😀", "<|endoftext|>"]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["cut off", *texts])[1:])
        ] == encode_texts(texts, name)
