"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from lapse.llm import whitening

SCHEMA = "id long, v array<double>, x string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(4)


def test_components_match_eigenvectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(500, 20)) * np.geomspace(1, 30, 20)).tolist()
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0], []]
    rows = whitening.quantised(frame(spark, vectors + vectors[:100] + odd), "id", "v")
    result = whitening.whiten(rows, "id", whitening.fit(rows)).toPandas()
    assert len(result) == 600 * 16 and set(result["n"]) == {500}

    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    centred = (500 * x - x.sum(0)) / 500
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    wanted = centred @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = result[result["id"] < 500].sort_values(["id", "component"])["whitened"].to_numpy().reshape(500, 16)
    assert np.allclose(got * np.sign((got * wanted).sum(0)), wanted, atol=1e-9)
    assert np.allclose(result["explained"][:16], values[::-1][:16] / values.sum(), rtol=1e-9)
    assert result["identity_error"].max() < 1e-10
    exact = {i: sum((500 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0))) for i, row in enumerate(x)}
    assert {i: d for i, d in zip(result["id"], result["deviation"]) if i < 500} == exact


def test_dependent_columns_have_no_component(spark):
    rows = whitening.quantised(frame(spark, [[i % 7, i % 5, i % 7 + i % 5, 3] for i in range(90)]), "id", "v")
    found = whitening.fit(rows)
    assert len(found.variances) == 2 and found.identity_error < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[1.5, 2.0]] * 3])
def test_without_variance_there_are_no_rows(spark, vectors):
    rows = whitening.quantised(frame(spark, vectors), "id", "v")
    assert whitening.whiten(rows, "id", whitening.fit(rows)).count() == 0
