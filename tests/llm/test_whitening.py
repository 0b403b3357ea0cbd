"""Whitening against a dense eigendecomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from shoplens.llm.whitening import fit_whitening, whitened_embeddings


def table(spark, rows):
    return spark.createDataFrame([(row,) for row in rows], "x array<bigint>")


@pytest.mark.parametrize("width,rows", [(48, 300), (3, 50), (40, 5), (2, 1)])
def test_directions_equal_a_dense_solution(spark, width, rows):
    x = np.floor(np.random.default_rng(width).normal(size=(rows, width)) * np.linspace(300, 100, width)).astype(int)
    model = fit_whitening(table(spark, x.tolist()))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(4, int((values > 1e-9 * max(values[0], 1)).sum()))
    assert model.n == rows and model.variances == pytest.approx(values[:kept], rel=1e-10)
    assert np.abs((model.directions * vectors[:, :kept]).sum(0)) == pytest.approx(np.ones(kept), abs=1e-9)
    assert model.total_variance == pytest.approx(values.sum(), abs=1e-9)


def test_odd_vectors_are_left_out_and_copies_count_once(spark, tmp_path):
    rows = [[float(v) for v in row] for row in np.random.default_rng(1).normal(size=(60, 6))]
    odd = [None, [], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [1.0]]
    vectors = rows + rows[:5] * 7 + odd
    spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 4 * 95 and {r.n for r in found} == {60} and found[0].identity_error < 1e-9
    x = np.floor(np.array(rows, np.float32).astype(float) * 256).astype(int)
    deviation = ((60 * x - x.sum(0)) ** 2).sum(1)
    assert all(r.deviation == deviation[r.vec_id if r.vec_id < 60 else (r.vec_id - 60) % 5] for r in found)


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
