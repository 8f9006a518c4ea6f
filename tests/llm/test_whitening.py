import numpy as np
from pyspark.sql import functions as F

from quarry.llm import whitening


def fitted(spark, vectors, **options):
    return whitening.fit_whitening(spark.createDataFrame([(v,) for v in vectors], "embedding array<double>"), **options)


def test_polynomial_of_a_matrix_with_empty_rows_and_repeated_roots(spark):
    pick = np.random.default_rng(1)
    part = pick.integers(-50, 50, (6, 4))
    matrix = np.zeros((9, 9), object)
    matrix[:6, :6] = part @ part.T
    matrix[7, 7] = matrix[8, 8] = 40
    found = whitening.characteristic_polynomial(spark, matrix)
    for x in range(10):  # a polynomial of this degree is known by its values at ten places
        assert sum(c * x**k for k, c in enumerate(found)) == determinant(x * np.eye(9, dtype=int).astype(object) - matrix)
    assert found[:4] == [0, 0, 0, found[3]] and found[3] != 0
    roots = whitening.largest_roots(found, 8)
    assert len(roots) == 6 and roots.count(40 << whitening.ROOT_BITS) == 2


def determinant(matrix):
    """Exact determinant by elimination without fractions."""
    rows, sign, before = matrix.tolist(), 1, 1
    for k in range(len(rows) - 1):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            rows[k], rows[pivot], sign = rows[pivot], rows[k], -sign
        for i in range(k + 1, len(rows)):
            rows[i] = [(a * rows[k][k] - rows[i][k] * b) // before for a, b in zip(rows[i], rows[k])]
        before = rows[k][k]
    return sign * rows[-1][-1]


def test_components_equal_those_of_an_eigenvalue_solver(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet")
    found = whitening.run_whitening(spark, f"{data_dir}/odd").toPandas()
    usable = [v for v, in vectors.select("embedding").collect() if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(1024 * np.array(usable, float))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = np.abs((x - x.mean(axis=0)) @ axes / np.sqrt(values))
    for k in range(8):
        rows = found[found.component == k + 1]
        assert np.allclose(np.sort(np.abs(rows.whitened)), np.sort(expected[:, k]), atol=1e-9)
        assert np.allclose(rows.explained, values[k] / np.trace(np.cov(x.T, bias=True)))
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(found[found.component == 1].deviation) == sorted(exact.astype(int))
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_unusable_and_equal_vectors(spark):
    odd = [None, [], [1.0, None], [float("nan"), 0.0], [float("inf"), 0.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, "own") for i, v in enumerate([*odd, [0.0, 1.0], [0.0, 3.0], [0.0, 3.0], [2.0**40, 0.0]])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, value string")
    model = whitening.fit_whitening(vectors.where("vec_id < 9"))
    assert model.n == 3 and len(model.explained) == 1 and abs(model.explained[0] - 1) < 1e-12
    found = whitening.add_whitened(vectors.where("vec_id < 9"), model).orderBy("vec_id").collect()
    assert [(r.vec_id, r.value, r.deviation) for r in found] == [(6, "own", 4096**2), (7, "own", 2048**2), (8, "own", 2048**2)]
    assert whitening.fit_whitening(vectors).n == 4  # exact with large numbers, too
    for none in (vectors.limit(0), vectors.where("vec_id = 0"), vectors.where(F.col("vec_id").isin(7, 8))):
        model = whitening.fit_whitening(none)
        assert model.explained == []
        assert all(row.whitened == [] for row in whitening.add_whitened(none, model).collect())
