import numpy as np
import pytest

from pedalcast.llm import queries, whitening
from pedalcast.llm.spectral import eigenpairs, polar_factor
from pedalcast.llm.whitening import fit_whitening, moments, whiten
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_df

SPECTRA = {
    "distinct": np.arange(40.0),
    "indefinite": np.arange(-5.0, 6.0),
    "graded": 10.0 ** -np.arange(0, 18, 0.5),
    "repeated": np.repeat([0.0, 1.0, 2.0], 9),
    "clustered": 1 + 1e-13 * np.arange(20),
    "one outlier": np.append(np.ones(30), 1e6),
    "equal": np.ones(12),
    "zero": np.zeros(3),
    "single": np.ones(1),
    "huge": 1e200 * np.arange(1.0, 6.0),
    "tiny": 1e-200 * np.arange(1.0, 6.0),
}


def create_embeddings_df(spark, vectors, partitions: int = 3):
    return create_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    ).repartition(partitions)


def collect_whitened_vectors(df) -> list:
    return [whitened for _, whitened in collect_sorted_rows(df, "vec_id", "whitened")]


def reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened coordinates and explained variance ratios from an SVD of the centred vectors."""
    u, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    return (u * signs)[:, :n_components] * len(vectors) ** 0.5, (
        singular_values**2 / (singular_values**2).sum()
    )[:n_components]


@pytest.mark.parametrize("condition", [1, 1e4, 1e14])
def test_polar_decomposition_has_orthogonal_and_symmetric_positive_factors(condition):
    u, vt = np.linalg.qr(np.random.default_rng(0).normal(size=(2, 20, 20))).Q
    matrix = u * np.geomspace(1, 1 / condition, 20) @ vt
    factor = polar_factor(matrix)
    np.testing.assert_allclose(factor.T @ factor, np.eye(20), atol=1e-13)
    np.testing.assert_allclose(
        factor.T @ matrix, vt.T * np.geomspace(1, 1 / condition, 20) @ vt, atol=1e-13
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_for_edge_case_spectra(name):
    spectrum = SPECTRA[name]
    for seed in range(5):
        basis = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(spectrum),) * 2)
        ).Q
        matrix = basis * spectrum @ basis.T
        tolerance = 1e-13 * np.abs(spectrum).max()
        eigenvalues, eigenvectors = eigenpairs(matrix)
        np.testing.assert_allclose(
            eigenvalues, np.sort(spectrum)[::-1], rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(spectrum)), atol=1e-13
        )


def test_eigenpairs_of_small_integer_matrices_with_eigenvalues_often_on_diagonal():
    rng = np.random.default_rng(0)
    for size in rng.integers(2, 7, 300):
        upper_triangle = np.triu(
            rng.integers(-1, 2, (size, size)) * (rng.random((size, size)) < 0.5)
        )
        matrix = (upper_triangle + upper_triangle.T).astype(float)
        eigenvalues, eigenvectors = eigenpairs(matrix)
        np.testing.assert_allclose(
            eigenvalues, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13
        )
        np.testing.assert_allclose(
            eigenvectors * eigenvalues @ eigenvectors.T, matrix, atol=1e-13
        )


def test_query_matches_svd_reference(spark, tables):
    vectors = np.vstack(
        tables.frame("SELECT embedding FROM embeddings ORDER BY vec_id").embedding
    ).astype(float)
    result = collect_whitened_vectors(queries.embedding_whitening(spark, tables.folder))
    np.testing.assert_allclose(result, reference_whitening(vectors, 32)[0], atol=1e-9)


def test_preserves_precision_with_large_offset_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = np.rint(rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) * 64) / 64
    vectors[:300] = vectors[0]
    df = create_embeddings_df(spark, (vectors + 2**30).tolist(), partitions=7)
    model, (expected, variance_ratios) = fit_whitening(df), reference_whitening(
        vectors, 6
    )
    np.testing.assert_allclose(model.explained, variance_ratios, rtol=1e-10)
    np.testing.assert_allclose(
        collect_whitened_vectors(whiten(df, model)), expected, atol=1e-5
    )
    np.testing.assert_allclose(
        moments(whiten(df, model), "whitened")[2], np.eye(6), atol=1e-10
    )


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    valid_vectors = [[1.0, 5.0, 1.0], [1.0, 5.0, 1.0], [3.0, 5.0, 3.0], [3.0, 5.0, 3.0]]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *([1.0, value, 2.0] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    df = with_conflicting_columns(
        create_embeddings_df(spark, valid_vectors + invalid_vectors)
    )
    model = fit_whitening(df)
    assert (model.count, model.explained.tolist()) == (4, [pytest.approx(1)])
    assert (
        collect_whitened_vectors(whiten(df, model))
        == [pytest.approx([sign]) for sign in (-1, -1, 1, 1)] + [None] * 7
    )
    assert_conflicting_columns_preserved(whiten(df, model))


@pytest.mark.parametrize(
    "vectors, expected", [([], []), ([None], [None]), ([[0.1, 0.7]] * 7, [[]] * 7)]
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = create_embeddings_df(spark, vectors)
    assert collect_whitened_vectors(whiten(df, fit_whitening(df))) == expected


def test_validates_dimension_before_allocating_matrices(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSION", 2)
    with pytest.raises(ValueError, match="3 entries"):
        fit_whitening(create_embeddings_df(spark, [[1.0, 2.0, 3.0]]))


def test_mean_estimate_gives_same_moments_in_one_scan(spark):
    vectors = np.random.default_rng(0).normal(0.3, size=(200, 4))
    rows_scanned = spark.sparkContext.accumulator(0)
    df = create_embeddings_df(spark, [*vectors.tolist(), [1.0], None])

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_df = df.mapInArrow(count_rows, df.schema)
    for mean_estimate, expected_scans in [(np.zeros(4), 1), (None, 2)]:
        rows_scanned.value = 0
        count, mean, covariance = moments(instrumented_df, rough_mean=mean_estimate)
        assert (count, rows_scanned.value) == (200, 202 * expected_scans)
        np.testing.assert_allclose(mean, vectors.mean(axis=0))
        np.testing.assert_allclose(covariance, np.cov(vectors.T, bias=True))


def test_uses_largest_dimension_when_frequencies_tie(spark):
    count, mean, _ = moments(
        create_embeddings_df(
            spark, [[9.0], [7.0], [1.0, 2.0], [3.0, 6.0], [1.0, 1.0, 1.0]]
        )
    )
    assert (count, mean.tolist()) == (2, [2, 4])
