"""Tests comparing rank-one updates and whitening with a dense eigendecomposition."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmsift.llm import queries
from firmsift.llm.spectrum import Spectrum, rank_one_update
from firmsift.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import (
    inject_task_failure,
    read_dataset_rows,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, math.inf, 0.0],
    [-math.inf, 0.0, 0.0],
]
MAGNITUDES = st.sampled_from(
    [0, 1e-30, 1e-17, 1e-14, 1e-8, 1e-3, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-8, 2, 1e9]
)


def table(vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )


def compute_dense_pca(rows, n_components):
    centered = rows - rows.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centered.T @ centered / len(rows))
    eigvecs = eigvecs[:, ::-1][:, :n_components]
    return eigvals[::-1], eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(eigvecs.shape[1])]
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(MAGNITUDES, MAGNITUDES, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=8,
    )
)
def test_rank_one_update_is_accurate_for_repeated_close_and_tiny_eigenvalues(entries):
    eigvals = np.sort([float(entry[0]) for entry in entries])
    row = np.array([float(magnitude * sign) for _, magnitude, sign in entries])
    matrix = np.diag(eigvals) + np.outer(row, row)
    updated_eigvals, eigvecs = rank_one_update(eigvals, np.eye(len(row)), row)
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(row))).max() < 1e-14
    assert (
        np.abs(eigvecs * updated_eigvals @ eigvecs.T - matrix).max()
        <= 1e-13 * matrix.max()
    )
    assert (np.diff(updated_eigvals) >= 0).all()


def test_incremental_batched_and_merged_spectra_match():
    rows = np.random.default_rng(0).integers(-9, 9, (200, 12)) + 1e6
    incremental = Spectrum.empty(12)
    for row in rows:
        incremental = incremental.with_rows(row[None])
    partials = [Spectrum.empty(12).with_rows(batch) for batch in (rows[:5], rows[5:])]
    for spectrum in (
        incremental,
        partials[0].with_rows(rows[5:]),
        partials[0].merged(Spectrum.empty(12)).merged(partials[1]),
    ):
        assert spectrum.count == 200 and np.allclose(
            spectrum.mean, rows.mean(axis=0), rtol=1e-14
        )
        assert np.allclose(
            spectrum.values[::-1] / 200, compute_dense_pca(rows, 12)[0], rtol=1e-9
        )


def test_tree_aggregation_matches_dense_pca_despite_task_failures(spark):
    rng = np.random.default_rng(1)
    rows = (rng.standard_normal((400, 3)) @ rng.standard_normal((3, 3)) + 50).astype(
        np.float32
    )
    rows = np.concatenate([rows, rows[:1].repeat(200, axis=0)]).astype(float)
    embeddings_df = spark.createDataFrame(
        table([*rows.tolist(), *INVALID_VECTORS, [1.0, 2.0]])
    ).repartition(7, "vec_id")
    model = fit_whitening(inject_task_failure(embeddings_df), n_components=2, fan_in=2)
    variances, components = compute_dense_pca(rows, 2)
    assert model.count == 600 and np.allclose(
        model.components, components, rtol=0, atol=1e-12
    )
    assert np.allclose(model.explained, variances[:2] / variances.sum(), rtol=1e-12)

    whitened_df = whiten(
        with_clashing_columns(embeddings_df).selectExpr(
            "*", "1 AS whitened", "2 AS vector"
        ),
        model,
    )
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]
    assert np.allclose(
        actual[:600], (rows - rows.mean(axis=0)) @ components / np.sqrt(variances[:2])
    )
    assert actual[600:] == [None] * 7 and identity_error(whitened_df, 2) < 1e-12


def test_whitened_embeddings_match_dense_pca_on_sample(spark, sample):
    embedding_rows = sorted(
        read_dataset_rows(sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in embedding_rows])).astype(
            np.int64
        )
        + 1_000_000
    )
    unique_vectors = np.unique(quantized, axis=0)
    n, (variances, components) = len(unique_vectors), compute_dense_pca(
        unique_vectors - 1e6, 16
    )
    actual = queries.whitened_embeddings(spark, sample.folder).toArrow()
    actual = actual.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: actual[name].to_numpy().reshape(-1, 16) for name in actual.column_names
    }

    assert (actual["component"] == range(1, 17)).all() and (actual["n"] == n).all()
    assert (
        actual["deviation"].T
        == ((n * quantized - unique_vectors.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    expected = (
        (quantized - unique_vectors.mean(axis=0)) @ components / np.sqrt(variances[:16])
    )
    assert (
        np.allclose(actual["whitened"], expected, rtol=0, atol=1e-9)
        and actual["identity_error"].max() < 1e-12
    )
    assert np.allclose(
        actual["explained"], variances[:16] / variances.sum(), rtol=1e-10
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        (INVALID_VECTORS, []),
        ([[0.5, 0.5, 0.5]] * 3, []),
        (
            [[0, 0, 0], [0.001, 0, 0], [1, 0, 0], [3e38, 0, 0], *INVALID_VECTORS],
            [(0, 4096, -1), (1, 4096, -1), (2, 4096, 1)],
        ),
        ([[0, 0], [1e12, 0]], [(0, None, -1), (1, None, 1)]),
    ],
)
def test_counts_duplicates_once_and_drops_zero_variance_components(
    spark, tmp_path, vectors, expected
):
    pq.write_table(table(vectors), tmp_path / "embeddings.parquet")
    actual = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())
    assert [
        (row.vec_id, row.deviation, round(row.whitened, 9)) for row in actual
    ] == expected
    assert all(
        (row.component, row.n, round(row.explained, 9)) == (1, 2, 1) for row in actual
    )
