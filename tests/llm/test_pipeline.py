"""Tests that each pipeline stage removes its injected bad data and leaves clean documents unchanged."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from firmsift.llm.tables import DOCUMENTS
from firmsift.sources.scratch import materialize, stage_to_parquet
from tests.llm.plain import generate_sentence
from tests.llm.support import collect_by_id, make_documents, read_dataset_rows
from tests.support import get_query_plan

ITEM = generate_sentence(100, 30)
PASSAGE = generate_sentence(101, 55)
CLEAN_TEXTS = {
    doc_id: generate_sentence(doc_id, 400, ("en", "de")[doc_id % 2])
    for doc_id in range(20)
}
INJECTED_TEXTS = {
    20: None,
    21: "",
    22: "1234 !!!",
    23: CLEAN_TEXTS[0],
    24: CLEAN_TEXTS[2].upper() + " end",
    25: f"{generate_sentence(25, 90)}<{PASSAGE}>",
    26: f"[{PASSAGE}]{generate_sentence(26, 90)}",
    27: f"{generate_sentence(27, 90)} {ITEM} {generate_sentence(28, 90)}",
    28: generate_sentence(29, 100_000),
    29: "asdf qwer zxcv hjkl uiop " * 20,
    30: "Hyvää huomenta, tänään on kaunis päivä ja menemme yhdessä järvelle kalastamaan.",
    31: "Công ty được thành lập trong khu công nghiệp vào tháng hai năm nay.",
}


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_injected_bad_data(spark, folder):
    texts = CLEAN_TEXTS | INJECTED_TEXTS
    languages = ["en", "de"] * 10 + [None] * (len(INJECTED_TEXTS) + 1)
    docs_df, ids_by_stage = (
        make_documents(
            spark, [*texts.values(), CLEAN_TEXTS[1]], [*texts, 1], languages
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_to_parquet(stage(spark, docs_df, folder))
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage[0] == sorted([*CLEAN_TEXTS, 1, *range(23, 29)])
    assert ids_by_stage[1] == ids_by_stage[2] == [*CLEAN_TEXTS, *range(25, 29)]

    expected = {
        doc_id: texts[doc_id].replace(PASSAGE, "")
        for doc_id in [*CLEAN_TEXTS, 25, 26, 28]
    }
    assert collect_by_id(docs_df, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert (
        collect_by_id(
            corpus_pipeline.pack_sequences(spark, docs_df, folder), "length"
        ).keys()
        == expected.keys()
    )


def test_deduplication_handles_null_and_duplicate_ids_with_one_shuffle_per_join_side(
    spark, folder
):
    expected = [
        (None, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[2]),
        (5, CLEAN_TEXTS[3]),
        (5, CLEAN_TEXTS[4]),
        (9, CLEAN_TEXTS[5]),
    ]
    duplicates = [
        (None, CLEAN_TEXTS[0]),
        (5, CLEAN_TEXTS[2].upper()),
        (None, CLEAN_TEXTS[5]),
    ]
    doc_ids, texts = zip(*duplicates, *expected)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, make_documents(spark, texts, doc_ids), folder
    )
    assert (
        len(
            re.findall(
                r"hashpartitioning\((cast\()?key", get_query_plan(deduplicated_df)
            )
        )
        == 2
    )
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_decontamination_keeps_clean_rows_with_same_id_and_avoids_shuffle(
    spark, folder
):
    docs_df = make_documents(
        spark,
        [INJECTED_TEXTS[27], CLEAN_TEXTS[0], INJECTED_TEXTS[27], CLEAN_TEXTS[1], None],
        [None, None, 3, 3, None],
    )
    repartitioned_df = materialize(
        docs_df.repartition(spark.sparkContext.defaultParallelism)
    )
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, repartitioned_df, folder)
    assert "hashpartitioning" not in get_query_plan(clean_df)
    assert {row[:2] for row in clean_df.collect()} == {
        (None, CLEAN_TEXTS[0]),
        (3, CLEAN_TEXTS[1]),
        (None, None),
    }


def test_language_filter_keeps_texts_when_training_labels_are_missing(spark, folder):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_documents(spark, ["word", "12", None]), folder
    )
    assert collect_by_id(filtered_df, "text") == {0: "word"}


def test_empty_corpus_returns_no_rows(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_cli_packs_retained_documents_into_padded_sequences(
    spark, folder, monkeypatch, capsys
):
    texts = [
        *CLEAN_TEXTS.values(),
        CLEAN_TEXTS[0],
        INJECTED_TEXTS[27],
        INJECTED_TEXTS[30],
    ]
    make_documents(spark, texts, langs=["en", "de"] * 10 + [None] * 3).write.parquet(
        f"{folder}/documents.parquet"
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", folder, f"{folder}/sequences"]
    )
    corpus_pipeline.main()
    sequences = pq.read_table(capsys.readouterr().out.strip()).to_pylist()
    assert {
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    } == CLEAN_TEXTS.keys()
    assert {len(sequence["ids"]) for sequence in sequences} == {4 * 2048}


def test_language_filter_keeps_high_quality_sample_documents(spark, sample):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, DOCUMENTS.read(spark, sample.folder), sample.folder
    )
    assert {
        row["doc_id"] for row in read_dataset_rows(sample, "labels") if row["quality"]
    } <= collect_by_id(filtered_df, "lang").keys()
