import numpy as np

from rarelens import PAYMENTS, frames
from rarelens.operators.labelled import Labelled
from rarelens.plans import diagnostics
from rarelens.plans.intake import normalise
from rarelens.plans.strategies import fit_strategies
from rarelens.sources.tables import read_table


def test_residual_quartiles_match_with_and_without_caching(
    spark, tiny_tables, monkeypatch
):
    data = Labelled.of(normalise(read_table(spark, tiny_tables, "card_txns")), PAYMENTS)
    fits = fit_strategies(data, ["weight_down", "oversample"])

    def compute_quartiles():
        return diagnostics.summarise_fits_with_residuals(data, fits)[
            list(diagnostics.RESIDUAL_LEVELS)
        ].collect()

    expected = compute_quartiles()
    monkeypatch.setattr(frames, "ROW_GROUP_ROWS", 0)
    np.testing.assert_allclose(compute_quartiles(), expected, rtol=1e-12)


def test_lowercase_columns_is_noop_when_already_lowercase(spark):
    df = spark.range(1)
    assert frames.lowercase_columns(df) is df
