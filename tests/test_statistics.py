"""Tests for quantiles, correlations, sketches and random sampling."""

import numpy as np
import pandas as pd
import pytest

from airshed.columns import POLLUTANTS
from airshed.operators.correlation import city_correlations
from airshed.operators.hot_cities import HotCities
from airshed.operators.sampling import random_split, sample_per_city
from airshed.plans import features, profiling
from tests.builders import make_edge_case_store, make_store_rows
from tests.support import (
    NAN,
    assert_same_rows,
    ts_at,
    from_pandas,
    write_landing_file,
    records,
    to_pandas,
)

QUANTILES = (0.0, 0.25, 0.5, 0.99, 1.0)


def _make_values_frame(by_city: dict[str, np.ndarray]) -> pd.DataFrame:
    pdf = pd.concat(
        [pd.DataFrame({"city": city, "value": vals}) for city, vals in by_city.items()],
        ignore_index=True,
    )
    return pdf.assign(
        ts=pd.date_range(ts_at(0), periods=len(pdf), freq="min", unit="us")
    )


def test_correlation_requires_two_pairs_and_nonzero_variance(spark):
    cases = {
        "opposite": ([1, 2, 3, NAN], [6, 4, 2, 100]),
        "constant": ([0.1] * 999, range(999)),
        "constant where paired": ([5, 5, 9], [1, 2, NAN]),
        "one pair": ([1, NAN], [1, 2]),
    }
    pdf = pd.concat(
        pd.DataFrame({"city": city, "a": a, "b": b}) for city, (a, b) in cases.items()
    )
    correlations_df = city_correlations(
        from_pandas(spark, pdf).repartition(7), [("a", "b")]
    )
    assert records(correlations_df.select("city", "n_pairs", "correlation")) == [
        ("constant", 999, None),
        ("constant where paired", 2, None),
        ("one pair", 1, None),
        ("opposite", 3, pytest.approx(-1)),
    ]


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """Return a landing directory with the edge cases plus one long series, and the same rows in pandas."""
    landing_dir = tmp_path_factory.mktemp("landing")
    rows = [
        *make_edge_case_store(),
        *make_store_rows("Long", range(-12_000, 0), seed=9),
    ]
    write_landing_file(landing_dir, "feature_store", rows)
    write_landing_file(landing_dir, "readings", [{**row, "co": None} for row in rows])
    return str(landing_dir), pd.DataFrame(rows)


def _assert_within_rank_error(
    values: pd.Series, estimate: float, quantile: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error_bound(spark, landed):
    landing_dir, readings = landed
    profile = to_pandas(profiling.approx_quartiles(spark, landing_dir)).set_index(
        "column_name"
    )
    assert (
        profile.loc["co", "n_values"] == 0 and profile.loc["co"].iloc[1:].isna().all()
    )
    for pollutant in set(POLLUTANTS) - {"co"}:
        values = readings[pollutant].dropna()
        row = profile.loc[pollutant]
        exact_stats = row[["n_values", "mean", "min_value", "max_value"]].tolist()
        assert exact_stats == pytest.approx(
            [len(values), values.mean(), values.min(), values.max()]
        )
        for percentile in (25, 50, 75):
            _assert_within_rank_error(values, row[f"p{percentile}"], percentile / 100)


def test_density_curve_approximates_exact_gaussian_kde(spark, landed):
    landing_dir, store = landed
    curves = to_pandas(profiling.index_density(spark, landing_dir))
    assert set(curves["city"]) == {
        city for city, group in store.groupby("city") if group["real_aqi"].nunique() > 1
    }
    for city, curve in curves.groupby("city"):
        values = store.loc[store["city"] == city, "real_aqi"].dropna()
        bandwidth = values.std() * len(values) ** -0.2
        distances = (
            np.subtract.outer(curve["real_aqi"].to_numpy(), values.to_numpy())
            / bandwidth
        )
        exact_density = np.exp(-(distances**2) / 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(
            curve["density"], exact_density, atol=0.005 * exact_density.max()
        )


def test_random_split_holds_out_20_percent_per_city_and_month(spark, landed):
    landing_dir, store = landed
    split_df = features.random_split(spark, landing_dir)
    split_pdf = to_pandas(split_df)
    assert len(split_pdf) == store["real_aqi"].count()
    for group_keys in (
        np.zeros(len(split_pdf)),
        split_pdf["city"],
        split_pdf["ts"].dt.month,
    ):
        holdout = (
            (split_pdf["split"] == "test").groupby(group_keys).agg(["sum", "size"])
        )
        assert (
            abs(holdout["sum"] - 0.2 * holdout["size"]) <= 3 * np.sqrt(holdout["size"])
        ).all()
    assert_same_rows(
        split_df.repartition(5).withColumn("split", random_split()), split_pdf
    )


def test_samples_are_full_size_uniform_and_without_replacement(
    spark, landed, either_layout
):
    landing_dir, store = landed
    samples = to_pandas(features.explanation_sample(spark, landing_dir))
    populations = store.dropna(subset="real_aqi")
    assert set(samples["city"]) == set(populations["city"])
    for city, population in populations.groupby("city"):
        sample = samples[samples["city"] == city]
        sample_size = min(500, len(population))
        assert sorted(sample["draw"]) == list(range(1, sample_size + 1))
        assert (
            sample["ts"].is_unique and (sample["n_population"] == len(population)).all()
        )
        assert len(sample.merge(population, on=["ts", "real_aqi"])) == sample_size
        assert abs(
            (sample["ts"] < population["ts"].median()).sum() - sample_size / 2
        ) <= 3 * np.sqrt(sample_size)


def test_splitting_hot_city_does_not_change_sample(spark, cut_cities):
    df = from_pandas(
        spark,
        _make_values_frame({"Large": np.arange(2_000.0), "Small": np.arange(9.0)}),
    )
    assert_same_rows(
        sample_per_city(df, 20, HotCities.find(df)),
        sample_per_city(df, 20, HotCities()),
    )
