"""Tests comparing whitening and its eigensolver with a dense eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.llm.corpus import python_job
from footfall.llm.subspace import leading_eigenpairs
from footfall.llm.totals import TreeSum
from footfall.llm.whitening import fit_whitening, whiten
from tests.llm.samples import rows

SPECTRA = {
    "narrow band": np.linspace(1.001, 0.999, 200),
    "power law": 1 / np.arange(1, 201) ** 2,
    "one outlier": np.append(1e8, np.linspace(2, 1, 199)),
    "tie across the block": np.append(np.full(60, 3.0), np.linspace(2, 1, 140)),
    "cluster across the block": np.append(
        np.linspace(3, 3 - 1e-7, 60), np.linspace(2, 0, 140)
    ),
    "low rank": np.append([5.0, 2.0, 1.0], np.zeros(197)),
    "hidden floor": np.append(np.linspace(1.01, 1, 199), 0),
    "identity": np.ones(200),
    "zero": np.zeros(200),
}


def make_embeddings_df(pairs, element_type=pa.float32()):
    """Build an Arrow table of embeddings, with extra columns whose names collide with those the operator uses."""
    conflicting_columns = {
        name: pa.nulls(len(pairs), pa.string())
        for name in ("vector", "whitened", "n", "block", "a.b")
    }
    ids, vectors = ([pair[i] for pair in pairs] for i in (0, 1))
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(element_type)),
            **conflicting_columns,
        }
    )


def solve_eigenpairs(eigenvalues):
    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    block_widths = []
    return (
        matrix,
        leading_eigenpairs(
            multiply, len(eigenvalues), wanted=8, spare=8, tolerance=1e-13
        ),
        block_widths,
    )


def assert_query_is_exact(spark, data_dir):
    points = [
        (row["vec_id"], tuple(math.floor(64 * x) + 1_000_000 for x in row["embedding"]))
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    distinct_points = np.array(sorted({point for _, point in points}))
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov((n * distinct_points - sums) / n, rowvar=False, bias=True)
    )
    top_eigenpairs = list(zip(eigenvalues[::-1][:16], eigenvectors.T[::-1]))
    expected = sorted(
        (
            vec_id,
            component,
            n,
            int(np.square(scaled_deviation).sum()),
            scaled_deviation / n @ axis / math.sqrt(eigenvalue),
            eigenvalue / eigenvalues.sum(),
        )
        for vec_id, point in points
        for scaled_deviation in [n * np.array(point) - sums]
        for component, (eigenvalue, eigenvector) in enumerate(top_eigenpairs, start=1)
        for axis in [eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])]
    )
    actual = rows(queries.whitened_embeddings(spark, str(data_dir)))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.array(actual)[:, 4:6] == pytest.approx(
        np.array(expected)[:, 4:], abs=1e-9
    )
    (identity_error,) = {row[6] for row in actual}
    assert identity_error < 1e-12


@pytest.mark.parametrize("name", SPECTRA)
def test_eigensolver_handles_edge_case_spectra(name):
    eigenvalues = SPECTRA[name]
    matrix, actual, _ = solve_eigenpairs(eigenvalues)
    assert actual.values == pytest.approx(eigenvalues[:8], abs=1e-12 * eigenvalues[0])
    assert matrix @ actual.vectors == pytest.approx(
        actual.vectors * actual.values, abs=1e-12 * eigenvalues[0]
    )
    assert actual.vectors.T @ actual.vectors == pytest.approx(np.eye(8), abs=1e-12)


def test_filtered_iteration_converges_in_few_thin_matrix_products():
    _, _, block_widths = solve_eigenpairs(SPECTRA["narrow band"])
    assert (
        len(block_widths) < 120 and max(block_widths) == 16
    )  # Unfiltered iteration needs many thousands of products.


def test_query_matches_a_dense_decomposition(spark, small_tables):
    assert_query_is_exact(spark, small_tables)


def test_query_handles_duplicate_and_invalid_embeddings(spark, tmp_path):
    vectors = np.random.default_rng(2).standard_normal((30, 5)).tolist()
    invalid_vectors = [
        None,
        [],
        [None, 1, 2, 3, 4],
        [math.nan] * 5,
        [math.inf, 0, 0, 0, 0],
        [0, 0, 0, 0, -math.inf],
    ]
    pairs = [
        *enumerate(vectors + [vectors[0]] * 20 + invalid_vectors),
        (3, vectors[3]),
        (3, vectors[4]),
    ]
    pq.write_table(make_embeddings_df(pairs), tmp_path / "embeddings.parquet")
    assert_query_is_exact(spark, tmp_path)


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3, [[3e38, 0.0]]])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    table = make_embeddings_df(list(enumerate(vectors)), pa.float64())
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert rows(queries.whitened_embeddings(spark, str(tmp_path))) == []
    assert len(fit_whitening(spark.createDataFrame(table), 2).variances) == 0


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    pq.write_table(
        make_embeddings_df([(1, [9e16]), (2, [8e16])]), tmp_path / "embeddings.parquet"
    )
    actual = rows(
        queries.whitened_embeddings(spark, str(tmp_path)),
        "vec_id",
        "deviation",
        "whitened",
    )
    assert actual == [(1, None, pytest.approx(1)), (2, None, pytest.approx(-1))]


def test_vectors_with_large_mean_are_whitened_up_to_their_rank(spark):
    rng = np.random.default_rng(3)
    vectors = 1e4 + rng.standard_normal((400, 3)) @ rng.standard_normal((3, 40))
    pairs = [(None, vector) for vector in vectors.tolist()] + [
        (1, [1.0, 2.0]),
        (2, [0.5] * 5000),
    ]
    embeddings_df = spark.createDataFrame(
        make_embeddings_df(pairs, pa.float64())
    ).repartition(5)
    model = fit_whitening(embeddings_df, components=6)
    whitened = np.array(
        [row.whitened for row in whiten(embeddings_df, model).collect()]
    )
    assert (
        whitened.shape == (400, 3)
        and model.explained.sum() == pytest.approx(1)
        and model.residual < 1e-13
    )
    assert np.cov(whitened, rowvar=False, bias=True) == pytest.approx(
        np.eye(3), abs=1e-9
    )


def test_tree_sum_aggregates_across_partitions(spark):
    with python_job(spark):
        tree_sum = TreeSum(spark.range(5, numPartitions=9), fan_in=2)
        assert tree_sum(
            lambda batch: np.bincount(batch["id"].to_numpy(), minlength=6)
        ).tolist() == [1] * 5 + [0]
