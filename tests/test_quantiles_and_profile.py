import math
import statistics

import numpy as np
import pytest

from rarelens.frames import create_local_dataframe
from rarelens.operators import profile, quantiles

QUANTILE_LEVELS = [0, 0.025, 0.3, 0.5, 0.975, 1]


def generate_edge_case_series():
    rng = np.random.default_rng(2)
    return [
        rng.normal(size=3000),
        1e9 + rng.random(3000) * 1e-3,
        np.where(rng.random(3000) < 0.6, 0.0, rng.random(3000)),
        rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-320, 308, 3000),
        1 + np.arange(3000) % 7 * np.finfo(float).eps,
        np.array([-1.7e308, -0.0, 0.0, 5e-324, 1e300, 1.7e308]),
        np.array([4.0]),
    ]


def create_long_format_df(spark, series):
    rows = [
        (index, value)
        for index, values in enumerate(series)
        for value in values.tolist()
    ]
    return create_local_dataframe(spark, rows, "series int, value double")


@pytest.mark.parametrize("direct_values, parts", [(200_000, 4096), (3, 8)])
def test_quantiles_are_exact_after_any_number_of_passes(
    spark, monkeypatch, direct_values, parts
):
    monkeypatch.setattr(quantiles, "DIRECT_VALUES", direct_values)
    monkeypatch.setattr(quantiles, "PARTS", parts)
    series = generate_edge_case_series()
    results = quantiles.find_quantiles(
        create_long_format_df(spark, series), QUANTILE_LEVELS
    )
    for index, values in enumerate(series):
        lower, upper, _ = zip(*results[index].quantiles)
        assert results[index].n == len(values)
        assert list(lower) == list(np.quantile(values, QUANTILE_LEVELS, method="lower"))
        assert list(upper) == list(
            np.quantile(values, QUANTILE_LEVELS, method="higher")
        )


def test_approximate_quantiles_are_within_rank_error(spark):
    series = generate_edge_case_series()[:5]
    results = quantiles.find_quantiles(
        create_long_format_df(spark, series), [0.8], rank_error=0.02
    )
    for index, values in enumerate(series):
        lower, upper = np.quantile(values, [0.779, 0.821])
        assert lower <= results[index].quantiles[0].value <= upper


def test_quantiles_interpolate_and_ignore_non_finite_values(spark):
    df = create_local_dataframe(
        spark, [(x, None) for x in (3, 1, math.nan, 5, 2, 4)], "x double, y double"
    )
    x, y = profile.compute_column_quantiles(
        df, ["x", "y"], {"low": 0.025, "high": 0.975}
    ).collect()
    assert x == ("x", 5, pytest.approx(1.1), pytest.approx(4.9))
    assert y == ("y", 0, None, None)


def test_mean_is_null_when_any_value_is_missing(spark):
    rows = [(4, 1.0, 2), (1, None, 4), (2, math.nan, 6), (3, 3.0, 8)]
    df = create_local_dataframe(spark, rows, "id int, x double, value int")
    assert sorted(profile.profile_table(df, ["x", "value"], "id").collect()) == [
        ("value", 2, "int", 4, 0, 0, 5.0, 4.0, "4"),
        ("x", 1, "double", 4, 2, 0, None, None, None),
    ]


def test_variance_is_numerically_stable_with_large_offset(spark):
    df = create_local_dataframe(
        spark, [(1e9 + x,) for x in (1, 2, 3, 4, 5)], "x double"
    )
    assert profile.compute_column_moments(df, ["x"]).first().variance == pytest.approx(
        2.5
    )


def test_moments_avoid_overflow_on_extreme_values(spark):
    columns = [1.7e308] * 1000, [3e155, *range(999)], [1e-150 * x for x in range(1000)]
    df = create_local_dataframe(spark, zip(*columns), "a double, b double, c double")
    for actual, values in zip(
        sorted(profile.compute_column_moments(df, df.columns).collect()), columns
    ):
        expected = statistics.mean(values), statistics.variance(values)
        np.testing.assert_allclose((actual.mean, actual.variance), expected, rtol=1e-12)


def test_columns_of_every_type_are_profiled(spark, settings):
    settings("spark.sql.session.timeZone", "America/New_York")
    # These timestamps are an hour apart but have the same local time because DST ends between them.
    early, late = (f"TIMESTAMP '2024-11-03 {hour}:30:07.25Z'" for hour in (5, 6))
    df = spark.sql(f"""
        SELECT * FROM VALUES
            (1, 'b', 0D, true, {late}, {2**60}, 1.50, array(1), NULL),
            (1, '', -0D, false, {early}, {2**60 + 1}, 2.25, array(), X'FF'),
            (4, 'NaN', 3D, NULL, NULL, {2**60}, 2.25, NULL, X'FE'),
            (NULL, 'B', 5D, true, NULL, {2**60}, 4.00, array(1), NULL)
        AS t(id, `a.b`, value, flag, at, big, price, list, bytes)
    """)
    profile_df = profile.profile_table(
        df, df.columns, ["id", "a.b"], distinct=True
    ).orderBy("position")
    assert profile_df[
        "data_type", "n_missing", "n_distinct", "mean", "first_text"
    ].collect() == [
        ("int", 1, 2, None, "1"),
        ("string", 0, 4, None, ""),
        ("double", 0, 3, 2, None),
        ("boolean", 1, 2, None, "false"),
        ("timestamp", 2, 2, None, "2024-11-03 05:30:07.250000"),
        ("bigint", 0, 2, 2**60, str(2**60 + 1)),
        ("decimal(3,2)", 0, 3, 2.5, "2.25"),
        ("array<int>", 1, 2, None, "[]"),
        ("binary", 2, 2, None, "FF"),
    ]
