import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rarelens import frames
from rarelens.operators.ordering import (
    SLICE,
    with_row_numbers,
    with_running_totals,
    sort_into_slices,
)

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def rows():
    """Return rows in ranking order, skewed towards one group and with half of the scores tied."""
    rng, size = np.random.default_rng(1), 6000
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(size),
            "team": rng.choice(["hot"] * 12 + [None, "", "a", "b"], size),
            "score": np.where(rng.random(size) < 0.5, 1.0, rng.random(size)),
            "kind": rng.choice(["x", "y", None], size),
            "amount": np.where(
                rng.random(size) < 0.1, np.nan, rng.integers(-5, 9, size)
            ),
        }
    )
    return pdf.sort_values(["score", "id"], ascending=[False, True]).set_index(
        "id", drop=False
    )


@pytest.fixture
def df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pandas(rows.sort_index(), preserve_index=False)
    )


def collect_in_ranking_order(result_df, rows):
    return result_df.toArrow().to_pandas().set_index("id").loc[rows.index]


@pytest.mark.parametrize("broadcast_rows", [1000, 1])
def test_row_numbers_match_pandas(df, rows, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    result = collect_in_ranking_order(
        with_row_numbers(df, [F.desc("score"), "id"], ["team"], "kind"), rows
    )
    by_team, by_team_and_kind = (
        rows.groupby(keys, dropna=False).id for keys in ("team", ["team", "kind"])
    )
    assert list(result.row_number) == list(by_team.cumcount() + 1)
    assert list(result.group_rows) == list(by_team.transform("size"))
    assert list(result.within_number) == list(by_team_and_kind.cumcount() + 1)
    assert list(result.within_rows) == list(by_team_and_kind.transform("size"))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_pandas(df, rows, by):
    result = collect_in_ranking_order(
        with_running_totals(df, [F.desc("score"), "id"], ["amount"], by), rows
    )
    groups = rows.amount.fillna(0).groupby(
        rows.team if by else np.zeros(len(rows)), dropna=False
    )
    assert list(result.running_amount) == list(groups.cumsum())
    assert list(result.total_amount) == list(groups.transform("sum"))
    assert result.amount.equals(rows.amount)


def test_skewed_group_with_tied_scores_is_partitioned_evenly(df):
    partition_counts = (
        sort_into_slices(df, [F.desc("score"), "id"], ["team"])
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 8
        and max(size for _, size in partition_counts) < 1.4 * 6000 / 8
    )
