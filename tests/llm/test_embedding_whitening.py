import numpy as np
import pytest

from clearwell.llm.embedding_whitening import cross_products, fit_whitening, to_steps, whiten

SCHEMA = "vec_id long, embedding array<float>, vector int, deviation string, key binary"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", b"y") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("low, high", [(-130, 140), (5, 6), (-(2**62), 2**62)])
def test_cross_products_are_exact(low, high):
    rows = np.random.default_rng(3).integers(low, high, (70, 5))
    assert (cross_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_whitening_equals_a_dense_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200
    broken = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    found, fit = whiten(table(spark, vectors + broken).repartition(5))
    rows = {r["vec_id"]: r for r in found.collect()}
    assert sorted(rows) == list(range(500))

    x = to_steps(vectors)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    want = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([rows[i]["whitened"] for i in range(500)])
    for k in range(4):
        assert min(abs(got[:, k] - want[:, k]).max(), abs(got[:, k] + want[:, k]).max()) < 1e-9
    assert [int(rows[i]["deviation"]) for i in range(500)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert fit.n == n and fit.sums == sums.tolist() and fit.identity_error < 1e-9
    assert fit.explained == pytest.approx((variances[::-1] / variances.sum())[:4])


def test_large_entries_keep_exact_deviations(spark):
    vectors = [[float(2**30), 0.0], [0.0, 1.0], [-float(2**31), 3.0]]
    found, fit = whiten(table(spark, vectors))
    x = to_steps(vectors).astype(object)
    assert [int(r["deviation"]) for r in found.orderBy("vec_id").collect()] == ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_vectors_have_no_components_to_scale_by(spark):
    found, fit = whiten(table(spark, [[1.0, 2.0]] * 3))
    assert [(r["deviation"], r["whitened"]) for r in found.collect()] == [("0", [None, None])] * 3
    assert (fit.n, fit.explained, fit.identity_error) == (1, [0.0, 0.0], 0.0)


def test_table_without_vectors_gives_no_rows(spark):
    empty = table(spark, [None])
    assert fit_whitening(empty.limit(0)) is None
    assert whiten(empty)[0].count() == 0
