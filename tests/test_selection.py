"""Check that cross-validation keeps cached and scratch data within executor capacity."""

from pathlib import Path

from rarelens import frames
from rarelens.operators.labelled import Labelled
from rarelens.plans.selection import cross_validate
from tests.test_jobs import LAYOUT, create_dataframe, sample


def test_rows_that_would_fill_the_heap_are_not_cached(spark):
    heap_rows = spark._jvm.Runtime.getRuntime().maxMemory() // (8 * 32)
    assert not frames.fits_in_cache(spark, heap_rows // 2, 32)
    assert frames.fits_in_cache(spark, heap_rows // 10, 32)


def test_each_fold_cleans_up_its_scratch_tables(spark):
    dataset = Labelled.of(create_dataframe(spark, sample()).coalesce(2), LAYOUT)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    result_df = cross_validate(dataset, ["undersample"], folds=2)
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert result_df["train_rows", "test_rows"].collect() == [(40, 200)] * 2
