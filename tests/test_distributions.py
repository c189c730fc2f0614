"""Tests for percentiles, density estimates and correlations."""

import numpy as np
import pytest

from evenhand.datasets import DATASETS
from evenhand.operators.profile import compute_correlation_matrix
from evenhand.operators.quantiles import (
    compute_approx_percentiles,
    compute_exact_percentiles,
    rank_values,
)
from evenhand.queries import audit
from tests import brute_force
from tests.compare import assert_rows

UNKNOWN = -99


@pytest.fixture
def samples():
    rng = np.random.default_rng(3)
    return {
        "single": np.array([4.0]),
        "pair": np.array([1.0, 2.0]),
        "constant": np.full(7, 0.1),
        "zeros": np.zeros(3),
        "mostly equal": np.array([5.0] * 20 + [9.0]),
        "tied": rng.integers(0, 6, 101).astype(float),
        "smooth": rng.lognormal(size=1234),
    }


@pytest.fixture
def values(table, samples):
    rows = [
        (name, value) for name, sample in samples.items() for value in (*sample, None)
    ]
    return table("name string, value double", rows)


@pytest.fixture(scope="module")
def predictor_values(odd_dir):
    """Return non-null predictor values keyed by (dataset, variable, gender)."""
    values_by_group = {}
    for dataset in DATASETS:
        records = brute_force.load_prepared_records(odd_dir, dataset).fillna(
            {"gender": UNKNOWN}
        )
        for name in dataset.measures:
            for gender, column in records.dropna(subset=name).groupby("gender")[name]:
                values_by_group[dataset.name, name, gender] = column.to_numpy(float)
    return values_by_group


def group_curves(report_df, order_col):
    rows = report_df.toPandas().fillna({"gender": UNKNOWN}).sort_values(order_col)
    return dict(list(rows.groupby(["dataset", "variable", "gender"])))


def assert_rank_error_within_tolerance(quantiles, sample):
    probabilities = np.arange(101) / 100
    sample = np.sort(sample)
    assert (np.diff(quantiles) >= 0).all()
    assert (quantiles[0], quantiles[-1]) == (sample[0], sample[-1])
    assert (
        sample.searchsorted(quantiles, "left") / len(sample) <= probabilities + 0.001
    ).all()
    assert (
        sample.searchsorted(quantiles, "right") / len(sample) >= probabilities - 0.001
    ).all()


def test_exact_percentiles_interpolate_linearly(values, samples):
    actual = compute_exact_percentiles(
        rank_values(values, ["name"]), ["name"]
    ).toPandas()
    for name, sample in samples.items():
        quantiles = actual[actual.name == name].sort_values("percent_no").x
        np.testing.assert_allclose(
            quantiles, np.quantile(sample, np.arange(101) / 100), atol=1e-12
        )


def test_approx_percentiles_within_tolerance_on_large_input(spark):
    df = spark.range(400_000).selectExpr("exp(randn(5)) AS value")
    quantiles = (
        compute_approx_percentiles(df, []).toPandas().sort_values("percent_no").x
    )
    assert_rank_error_within_tolerance(
        quantiles.to_numpy(), df.toArrow()["value"].to_numpy()
    )


def test_approx_predictor_quantiles_within_tolerance(spark, odd_dir, predictor_values):
    curves = group_curves(
        audit.approx_predictor_quantiles(spark, odd_dir), "percent_no"
    )
    assert curves.keys() == predictor_values.keys()
    for key, curve in curves.items():
        assert set(curve.n_values) == {len(predictor_values[key])}
        assert_rank_error_within_tolerance(curve.x.to_numpy(), predictor_values[key])


def test_approx_predictor_density_within_tolerance(spark, odd_dir, predictor_values):
    curves = group_curves(audit.approx_predictor_density(spark, odd_dir), "point")
    assert curves.keys() == {
        key for key, sample in predictor_values.items() if len(sample) > 1
    }
    for key, curve in curves.items():
        sample = predictor_values[key]
        bandwidth = brute_force.bandwidth(sample)
        expected = brute_force.density(sample, curve.x.to_numpy(), bandwidth)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.density, expected, atol=0.002 * expected.max())


def test_correlations_with_nulls_constants_and_large_means(table):
    rows = [
        (1e12 + x, y, 0.1, 9 - x) for x, y in [(1, 2.0), (2, 1.0), (3, 4.0), (8, None)]
    ]
    df = table("far double, gappy double, constant double, falling int", rows)
    assert_rows(
        compute_correlation_matrix(df, df.columns).where("x = 'far'").drop("x"),
        [
            ("far", 4, 1.0, 1.0),
            ("falling", 4, -1.0, -1.0),
            ("gappy", 3, 0.654654, None),
            ("constant", 4, None, None),
        ],
    )
