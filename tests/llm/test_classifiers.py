"""Tests for the conditional random field (against brute force) and the toxicity and quality models built on it."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmsift.llm import queries
from firmsift.llm.crf import SequenceBatch, Crf
from firmsift.llm.examples import sample_examples
from firmsift.llm.quality import fit_quality_model, score_quality
from firmsift.llm.toxicity import fit_toxicity, tag_toxicity
from tests.llm.plain import generate_sentence
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_dataset_rows,
    with_clashing_columns,
)

# Made-up insults.
INSULTS = [
    "zorblat",
    "quuxoid",
    *(f"grumpf{suffix}" for suffix in "a o um ix er".split()),
]


def make_crf(parameters):
    return Crf(parameters[:6].reshape(3, 2), parameters[6:])


def labels(spark, label_col, values):
    rows = (
        [*enumerate(values), (None, 1), (0, None), (0, values[0]), (10**6, 1)]
        if values
        else []
    )
    return with_clashing_columns(
        spark.createDataFrame(rows, f"doc_id bigint, {label_col} int")
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    batch = SequenceBatch(
        rng.integers(5, size=(2, 4)),
        rng.integers(4, size=11),
        np.array([0, 0, 1, 8, 8, 11]),
    )
    parameters = rng.normal(size=11)
    true_labels = rng.random(11) < 0.5
    crf, marginals, loss = make_crf(parameters), [], 0
    for start, end in pairwise(np.unique(batch.offsets)):
        emission_scores = crf.weights[batch.features[:, batch.kinds[start:end]]].sum(
            axis=0
        )
        paths = list(product([0, 1], repeat=end - start))
        transition_scores = [
            sum(crf.transitions[transition] for transition in pairwise([2, *path]))
            for path in paths
        ]
        weights = np.exp(paths @ emission_scores + transition_scores)
        marginals += list(weights @ paths / weights.sum())
        loss -= np.log(
            weights[paths.index(tuple(true_labels[start:end]))] / weights.sum()
        )

    assert crf.marginals(batch) == pytest.approx(marginals)
    assert crf.loss(batch, true_labels)[0] == pytest.approx(loss)
    numerical_gradient = [
        (make_crf(parameters + step).loss(batch, true_labels)[0] - loss) / 1e-6
        for step in 1e-6 * np.eye(11)
    ]
    assert crf.loss(batch, true_labels)[1] == pytest.approx(
        numerical_gradient, abs=1e-4
    )


@pytest.mark.parametrize(
    "query, label, fold, n_folds",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_predicts_held_out_labels(spark, large_sample, query, label, fold, n_folds):
    predictions = collect_by_id(
        query(spark, large_sample.folder), "held_out", "score", "predicted"
    )
    assert len(predictions) == len(read_dataset_rows(large_sample, "documents"))
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    label_rows = read_dataset_rows(large_sample, "labels")
    confusion = Counter(
        (row[label], predictions[row["doc_id"]][2])
        for row in label_rows
        if predictions[row["doc_id"]][0]
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 20 * confusion[0, 1]
    )


@pytest.mark.parametrize(
    "query, fold, n_folds",
    [
        (queries.document_languages, 0, 5),
        (queries.toxicity_scores, 2, 4),
        (queries.quality_scores, 0, 5),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample, tmp_path, query, fold, n_folds
):
    for table_name, overrides in {
        "documents": {"lang": "xx"},
        "labels": {"toxic": 1, "quality": 0},
    }.items():
        rows, schema = read_dataset_rows(sample, table_name), pq.read_schema(
            f"{sample.folder}/{table_name}.parquet"
        )
        rows = [
            (
                row | overrides
                if zlib.crc32(b"%d" % row["doc_id"]) % n_folds == fold
                else row
            )
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / f"{table_name}.parquet"
        )
    assert collect_by_id(query(spark, str(tmp_path)), "score") == pytest.approx(
        collect_by_id(query(spark, sample.folder), "score")
    )


def test_fits_toxicity_without_downsampling(spark):
    texts = [
        generate_sentence(seed // 2, 200) + " zorblat" * (seed < 60)
        for seed in range(120)
    ]
    train_df = make_documents(spark, texts)
    labels_df = train_df.selectExpr("doc_id", "int(doc_id < 60) AS toxic")
    downsampled_model = fit_toxicity(train_df, labels_df)
    full_model = fit_toxicity(
        train_df, labels_df, plain_stride=1, skip_near_copies=False
    )
    assert 0 < 2 * len(downsampled_model.features) < len(full_model.features)


def test_toxic_spans_use_code_point_offsets_even_in_long_texts(spark):
    rng = random.Random(0)
    insults = (" ".join(rng.sample(INSULTS, 1 + seed % 2)) for seed in range(80))
    toxic_texts = [
        f"{generate_sentence(seed, 30)} {words} {generate_sentence(seed + 999, 9)}"
        for seed, words in enumerate(insults)
    ]
    train_df = make_documents(
        spark,
        toxic_texts
        + [generate_sentence(seed, 40) for seed in range(100, 400)]
        + EDGE_CASE_TEXTS,
    )
    model = fit_toxicity(train_df, labels(spark, "toxic", [1] * 80 + [0] * 309))

    long_text = generate_sentence(500, 100_000)
    texts = [
        "Ré 😀 ZORBLAT, quuxoid the",
        f"{long_text} grumpfa",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        tag_toxicity(make_documents(spark, texts), model), "score", "spans"
    )
    span_texts = {
        doc_id: [texts[doc_id][start:end] for start, end, _ in spans]
        for doc_id, (_, spans) in actual.items()
    }
    assert {doc_id: words for doc_id, words in span_texts.items() if words} == {
        0: ["ZORBLAT, quuxoid"],
        1: ["grumpfa"],
    }
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id][0] >= 0.3] == [0, 1]
    assert actual[3][0] == actual[4][0] == 0


def test_quality_is_length_weighted_mean_of_line_scores(spark):
    good_texts = [
        "\n".join(generate_sentence(10 * seed + line, 25) for line in range(4))
        for seed in range(120)
    ]
    bad_texts = [text.upper().replace(" ", "!! ") for text in good_texts[:60]]
    model = fit_quality_model(
        make_documents(spark, bad_texts + good_texts[60:] + EDGE_CASE_TEXTS),
        labels(spark, "quality", [0] * 60 + [1] * 60),
    )

    texts = [
        good_texts[0],
        bad_texts[1] * 500,
        f"{good_texts[2]}\n\n{bad_texts[3]}",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        score_quality(make_documents(spark, texts), model), "score", "lines"
    )
    assert (
        actual[0][0] > 0.9
        and actual[1][0] < 0.1
        and actual[3] == actual[4] == actual[5] == (0, [])
    )
    score, lines = actual[2]
    assert [line.line_no for line in lines] == [1, 2, 3, 4, 6, 7, 8, 9]
    assert lines[1].p_good > 0.9 and lines[-2].p_good < 0.1
    lengths = [len(line) for line in texts[2].split("\n") if line]
    assert score == pytest.approx(
        np.average([line.p_good for line in lines], weights=lengths)
    )


def test_span_labels_separate_toxic_words_from_correlated_words(spark):
    # 'honestly' also occurs only in toxic texts, so only the span labels show that it is harmless.
    texts = [
        f"Ré 😀 honestly zorblat {generate_sentence(seed, 30)}" for seed in range(30)
    ] + [generate_sentence(n, 30) for n in range(30, 99)]
    spans = [(16, 18), None, (None, 9), (12, 6), (10**6, 10**7)]
    rows = [
        (n, int(n < 30), spans if n < 30 else [] if n % 2 else None)
        for n in range(len(texts))
    ]
    labels_df = spark.createDataFrame(
        rows, "doc_id bigint, toxic int, marks array<struct<start: int, end: int>>"
    )
    unseen_text = f"{generate_sentence(200, 9)} honestly {generate_sentence(201, 9)} zorblat {generate_sentence(202, 9)}"

    model = fit_toxicity(make_documents(spark, texts), labels_df, spans="marks")
    [prediction] = tag_toxicity(make_documents(spark, [unseen_text]), model).collect()
    assert [unseen_text[start:end] for start, end, _ in prediction.spans] == [
        "zorblat"
    ] and prediction.score >= 0.3


def test_line_labels_identify_bad_lines_in_good_documents(spark):
    def make_page(seed):
        lines = [generate_sentence(10 * seed + line, 25) for line in range(4)]
        lines.insert(seed % 5, f"*** CLICK {seed} $$$")
        return "\n" + "\n".join(lines)

    rows = [(seed, 1, [seed % 5 + 2, None, 99]) for seed in range(40)] + [(40, 1, None)]
    labels_df = spark.createDataFrame(
        rows, "doc_id bigint, quality int, marks array<int>"
    )
    model = fit_quality_model(
        make_documents(spark, [*map(make_page, range(40)), generate_sentence(0, 25)]),
        labels_df,
        bad_lines="marks",
    )
    [prediction] = score_quality(
        make_documents(spark, [make_page(72)]), model
    ).collect()
    assert [line.line_no for line in prediction.lines if line.p_good < 0.5] == [
        4
    ] and prediction.score > 0.9


def test_null_id_is_excluded_from_all_folds(spark):
    folds_df = make_documents(spark, ["text"], [None]).select(
        *(queries.in_fold(fold, 3) for fold in range(3))
    )
    assert folds_df.collect() == [(False, False, False)]


def test_models_without_training_examples_return_default_scores(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(spark, ["a b", "a b"], [1, 1])
    toxicity_model = fit_toxicity(empty_df, labels(spark, "toxic", []))
    quality_model = fit_quality_model(docs_df, labels(spark, "quality", []))
    assert [row.score for row in tag_toxicity(docs_df, toxicity_model).collect()] == [
        0,
        0,
    ]
    assert [row.score for row in score_quality(docs_df, quality_model).collect()] == [
        0.5,
        0.5,
    ]
    assert (
        tag_toxicity(empty_df, toxicity_model).collect()
        == score_quality(empty_df, quality_model).collect()
        == []
    )


def test_sampling_respects_size_limit_and_deduplicates(spark):
    texts = (
        [generate_sentence(seed, 200) for seed in range(50)]
        + ["copy"] * 50
        + [generate_sentence(99, 2000)]
    )
    labels_df = labels(spark, "toxic", [0] * 50 + [1] * 51)
    sampled_texts, is_toxic, _ = sample_examples(
        make_documents(spark, texts), labels_df, "toxic", 10_000
    )
    assert sampled_texts.filter(is_toxic).to_pylist() == ["copy"]
    assert 8000 < sum(map(len, sampled_texts.filter(~is_toxic).to_pylist())) <= 10_000
