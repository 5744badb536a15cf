import itertools
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import get_query_plan
from tests.llm.embeddings import INVALID_VECTORS, embeddings, random_gaussian
from threadlens.llm import queries, spectrum
from threadlens.llm.whitening import Whitener


def scatter_matrix(rows):
    rows = np.asarray(rows).astype(object)
    return rows.T @ rows


def reference_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recursion in Python integers."""
    coefficients = [1]
    identity = np.eye(len(matrix), dtype=int).astype(object)
    product = 0 * identity
    for k in range(1, len(matrix) + 1):
        product = matrix @ (product + coefficients[-1] * identity)
        coefficients.append(-product.trace() // k)
    return coefficients


def collect_whitened(model, df):
    return np.array(
        [row.whitened for row in model.transform(df).select("whitened").collect()]
    )


@pytest.mark.parametrize(
    ("n_rows", "size", "filled"), [(30, 12, 1), (3, 9, 1), (9, 9, 0.2), (1, 1, 1)]
)
def test_characteristic_polynomial_is_exact_even_with_zero_pivots(n_rows, size, filled):
    rng = np.random.default_rng(size)
    rows = rng.integers(-(10**12), 10**12, (n_rows, size))
    matrix = scatter_matrix(rows * (rng.random(rows.shape) < filled))
    expected = reference_polynomial(matrix)
    assert spectrum.characteristic_polynomial(matrix) == expected
    assert spectrum.polynomial_modulo(matrix, 3).tolist() == [
        value % 3 for value in expected
    ]


def test_largest_roots_reports_multiplicities_and_excludes_zeros():
    eigenvalues = [10**30 + 1, 10**30, 8, 8, 8, 1, 0, 0]
    coefficients = reference_polynomial(np.diag(np.array(eigenvalues, object)))
    roots = spectrum.largest_roots(coefficients, 8)
    assert [root.multiplicity for root in roots] == [1, 1, 3, 1]
    for root, expected in zip(roots, (10**30 + 1, 10**30, 8, 1)):
        assert abs(root.value / expected - 1) < Fraction(1, 2**spectrum.ROOT_BITS)
    assert [root.multiplicity for root in spectrum.largest_roots(coefficients, 4)] == [
        1,
        1,
        2,
    ]


def test_eigenpairs_are_resolved_beyond_double_precision():
    basis = np.array([[2, 3, 6], [3, -6, 2], [6, 2, -3]], object)
    matrix = basis.T @ np.diag(np.array([10**25 + 1, 10**25, 1], object)) @ basis
    eigenvalues, eigenvectors = spectrum.leading_eigenpairs(matrix, 3)
    assert [round(value / 49) for value in eigenvalues] == [10**25 + 1, 10**25, 1]
    assert eigenvectors == pytest.approx(
        np.array([[2, 3, 6], [-3, 6, -2], [6, 2, -3]]) / 7, abs=1e-15
    )


def test_whitening_query_matches_dense_solver(spark, small_tables):
    table = pq.read_table(f"{small_tables}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(int) + 1_000_000
    )
    unique_points = np.unique(points, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    expected = (
        (points - unique_points.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-17:-1]

    actual = queries.whitened_embeddings(spark, small_tables).toPandas()
    pivoted = actual.pivot(index="vec_id", columns="component")
    whitened, deviation, explained = (
        pivoted[column][list(range(1, 17))].to_numpy()
        for column in ("whitened", "deviation", "explained")
    )
    assert len(actual) == 16 * len(points) and set(actual.n) == {len(unique_points)}
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-8
    )
    assert (
        deviation.T
        == ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert explained[0] == pytest.approx(
        variances[:-17:-1] / variances.sum(), rel=1e-12
    )
    [identity_error] = set(actual.identity_error)
    assert 0 < identity_error < 1e-13


def test_fit_is_invariant_to_duplicates_invalid_rows_and_partitioning(spark):
    vectors = random_gaussian(0, 40, 4) @ random_gaussian(1, 4, 4)
    baseline_model = Whitener.fit(embeddings(spark, vectors).coalesce(1))
    rows = [*vectors, *[vectors[0]] * 100, *INVALID_VECTORS]
    df = embeddings(spark, rows, vec_id=[None] * len(rows))
    model = Whitener.fit(df, zero_point=1_000_000)
    assert model.n == 40 and (model.components == baseline_model.components).all()
    assert (model.variances == baseline_model.variances).all()

    result_df = model.transform(df)
    assert result_df.columns == [*df.columns, "whitened", "deviation"]
    assert result_df.count() == 140 and "Exchange" not in get_query_plan(result_df)


def test_equal_variances_yield_orthogonal_components_and_constant_dimensions_are_dropped(
    spark,
):
    corners = [[*corner, 7.0] for corner in itertools.product([0.0, 1.0], repeat=3)]
    df = embeddings(spark, corners)
    model = Whitener.fit(df)
    assert (
        model.explained == pytest.approx([1 / 3] * 3) and model.identity_error < 1e-14
    )
    assert np.cov(collect_whitened(model, df).T, bias=True) == pytest.approx(np.eye(3))


def test_whitens_data_with_ill_conditioned_covariance(spark):
    large_value = 2.0**33
    df = embeddings(
        spark,
        [
            [large_value, large_value],
            [-large_value, -large_value],
            [1 / 64],
            [0.0, 1 / 64],
        ],
    ).coalesce(1)
    model = Whitener.fit(df)
    assert (
        model.variances == pytest.approx([(64 * large_value) ** 2, 0.25])
        and model.identity_error < 1e-4
    )
    assert [row.deviation for row in model.transform(df).collect()] == [
        None,
        None,
        10,
        10,
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[0.5, 0.25]] * 3])
def test_zero_variance_input_produces_no_components(spark, tmp_path, vectors):
    df = embeddings(spark, vectors).select("vec_id", "embedding")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_fit_rejects_values_outside_quantization_range(spark):
    with pytest.raises(Exception, match="too large"):
        Whitener.fit(embeddings(spark, [[3e38]]))


def test_root_counting_and_refinement_run_only_inside_mapper(monkeypatch):
    original_shifted = spectrum._shifted

    def mapper(func, items):
        with monkeypatch.context() as patch:
            patch.setattr(spectrum, "_shifted", original_shifted)
            return list(map(func, items))

    monkeypatch.setattr(spectrum, "_shifted", None)
    eigenvalues = [2**40, 2**39, 2**39, *range(40, 0, -1)]
    coefficients = reference_polynomial(np.diag(np.array(eigenvalues, object)))
    roots = spectrum.largest_roots(coefficients, 16, mapper)
    assert [
        round(root.value) for root in roots for _ in range(root.multiplicity)
    ] == eigenvalues[:16]


def test_high_dimensional_components_match_floating_point_solver(spark):
    vectors = np.random.default_rng(0).integers(-100, 100, (400, 160))
    rows = [(row,) for row in (vectors / 64).tolist()]
    model = Whitener.fit(
        spark.createDataFrame(rows, "embedding array<float>"), n_components=8
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.variances == pytest.approx(variances[:-9:-1], rel=1e-12)
    assert np.abs(model.components @ eigenvectors[:, :-9:-1]) == pytest.approx(
        np.eye(8), abs=1e-9
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 40])
def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path, n_vectors):
    vectors = random_gaussian(0, n_vectors, 5)
    model = Whitener.fit(embeddings(spark, vectors), n_components=3, zero_point=10**6)
    model.save(spark, f"{tmp_path}/my model")
    loaded_model = Whitener.load(spark, f"{tmp_path}/my model")
    new_df = embeddings(spark, [*random_gaussian(1, 9, model.grid.width), None])
    assert loaded_model.transform(new_df).collect() == model.transform(new_df).collect()
    assert loaded_model.explained.tolist() == model.explained.tolist()
