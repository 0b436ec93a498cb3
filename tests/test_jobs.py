"""Tests for batch job outputs, idempotency and crash recovery."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rarelens import PAYMENTS, ConvergenceError, Layout, cli, frames
from rarelens.frames import create_local_dataframe
from rarelens.operators.labelled import Labelled
from rarelens.plans import comparison, intake, upkeep
from rarelens.plans.comparison import Comparison
from rarelens.plans.strategies import STRATEGIES, fit_strategies
from rarelens.queries import catalogue
from rarelens.sources import folders
from rarelens.sources.saved_models import load_model, model_terms
from rarelens.sources.stored import StoredTable
from rarelens.sources.tables import read_table
from tests import brute_force as plain

LAYOUT = Layout(("a", "b"), label="fraud")
CLI_OPTIONS = ["--features", "A", "b", "--label", "fraud"]


def sample(separable=False):
    rng = np.random.default_rng(10)
    fraud = (np.arange(400) % 10 == 0).astype(int)
    a = rng.normal(size=400) + fraud * (100 if separable else 1.5)
    return pd.DataFrame(
        {"id": range(400), "a": a, "b": rng.normal(size=400), "fraud": fraud}
    )


def create_dataframe(spark, pdf):
    schema = "id bigint, a double, b double, fraud int"
    return create_local_dataframe(spark, pdf.itertuples(index=False), schema)


def write_csv_folder(tmp_path, pdf):
    (tmp_path / "csv").mkdir()
    pdf.drop(columns="id").to_csv(tmp_path / "csv" / "rows.csv", index=False)
    return str(tmp_path / "csv")


def read_stored_table(spark, path):
    return StoredTable(spark, str(path)).read()


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_commands_handle_typical_csv_export(spark, command, tmp_path, capsys):
    pdf = sample().assign(
        shop='Made-up "Shop", Inc\nHigh St', twice=lambda df: 2 * df.a
    )
    csv_dir = write_csv_folder(tmp_path, pdf)
    output = tmp_path / "out"
    assert command("load", csv_dir, output, "--distinct") == 0
    assert read_stored_table(spark, output / "rows").dtypes[5:7] == [
        ("fraud", "bigint"),
        ("shop", "string"),
    ]
    assert (
        read_stored_table(spark, output / "profile")
        .where("column_name = 'shop'")
        .first()
        .n_distinct
        == 1
    )

    collinear_args = [
        csv_dir,
        output,
        "--features",
        "a",
        "twice",
        "b",
        "--label",
        "fraud",
    ]
    assert command("compare", *collinear_args, "--strategies", "weight_down") == 1
    assert "aliased: twice" in capsys.readouterr().err
    assert command("fit", *collinear_args, "--drop-aliased") == 0
    std_errors = dict(
        read_stored_table(spark, output / "coefficients")["term", "std_error"].collect()
    )
    assert std_errors.pop("twice") is None and all(std_errors.values())

    assert command("sparse", csv_dir, output, *CLI_OPTIONS, "--steps", 1) == 0
    assert read_stored_table(spark, output / "path").first().n_selected == 1
    assert command("drift", csv_dir, output, *CLI_OPTIONS, "--new", csv_dir) == 0
    assert (
        read_stored_table(spark, output / "drift")["ks_distance", "psi"].collect()
        == [(0, 0)] * 2
    )


def test_compare_command_writes_all_tables(spark, command, tmp_path, capsys):
    output = tmp_path / "out"
    assert (
        command(
            "compare",
            write_csv_folder(tmp_path, sample()),
            output,
            "--seed",
            3,
            *CLI_OPTIONS,
        )
        == 0
    )
    assert "undersample" in capsys.readouterr().out
    assert read_stored_table(spark, output / "files").collect() == [
        ("rows.csv", True, [], [], 400, 400)
    ]
    assert read_stored_table(spark, output / "profile").count() == 3
    assert dict(
        read_stored_table(spark, output / "class_balance")["fraud", "n"].collect()
    ) == {0: 360, 1: 40}
    job = Comparison(spark, str(output))
    for name, expected_count in (("curves", 400), ("coefficients", 3), ("balance", 2)):
        row_counts = job.read(name).groupBy("strategy").count().collect()
        assert dict(row_counts) == dict.fromkeys(STRATEGIES, expected_count)
    assert (
        job.read("balance").where("strategy = 'smote' AND class = 1").first().n_added
        == 320
    )


def test_compare_command_writes_full_report_for_csv_with_extra_columns(
    spark, command, tmp_path
):
    pdf = (
        sample()
        .assign(shop="kiosk")
        .astype({"b": object})[["id", "fraud", "shop", "b", "a"]]
    )
    pdf.loc[0, "a"], pdf.loc[1, "a"], pdf.loc[2, "b"], pdf.loc[3, "b"] = (
        900,
        -900,
        None,
        "junk",
    )
    output = tmp_path / "out"
    options = ["--strategies", "base", "undersample", "--report-on", "B"]
    assert (
        command(
            "compare", write_csv_folder(tmp_path, pdf), output, *options, *CLI_OPTIONS
        )
        == 0
    )
    rejects_df = read_stored_table(spark, output / "rejects")[
        "line_no", "reason", "bad_column"
    ]
    assert rejects_df.collect() == [(5, "bad_value", "b")]

    job = Comparison(spark, str(output))
    suspect_df = job.read("suspect_rows").where("strategy = 'base'")["line_no", "kind"]
    assert sorted(suspect_df.collect()) == [(2, "one"), (3, "zero"), (4, "missing")]
    points = job.read("chart_points").where("strategy = 'base'").collect()
    assert sorted(point.rank for point in points) == [1, 100, 200, 300, 398]
    assert dict(job.read("summary")["strategy", "df_residual"].collect()) == {
        "base": 395,
        "undersample": 77,
    }
    dependence_pdf = job.read("dependence").toPandas()
    [slope] = (
        job.leaderboard().where("strategy = 'undersample'").first().coefficients[2:]
    )
    assert len(dependence_pdf) == 51
    assert np.polyfit(dependence_pdf.var_value, dependence_pdf.mean_logit, 1)[
        0
    ] == pytest.approx(slope)


@pytest.mark.parametrize("separable", [False, True])
def test_select_command_saves_refitted_best_model_if_any(
    spark, command, tmp_path, separable
):
    pdf, output = sample(separable), tmp_path / "out"
    options = ["--strategies", "weight_up", "weight_down", "--folds", 2, *CLI_OPTIONS]
    assert command("select", write_csv_folder(tmp_path, pdf), output, *options) == 0
    selected = [
        row.strategy
        for row in read_stored_table(spark, output / "folds")
        .where("selected")
        .collect()
    ]
    assert selected == ([] if separable else ["weight_down"] * 2)
    assert (output / "model").exists() != separable
    if selected:
        y = pdf.fraud.to_numpy()
        expected = plain.irls(
            pdf[["a", "b"]].to_numpy(), y, plain.class_weights(y, "weight_down")
        )
        saved_model = load_model(
            read_stored_table(spark, output / "model"), LAYOUT.features, "weight_down"
        )
        np.testing.assert_allclose(saved_model, expected[0])


def test_fit_command_writes_full_summary(spark, command, tmp_path):
    assert (
        command(
            "fit", write_csv_folder(tmp_path, sample()), tmp_path / "out", *CLI_OPTIONS
        )
        == 0
    )
    [summary] = read_stored_table(spark, tmp_path / "out" / "summary").collect()
    assert (
        summary.passes > 1
        and summary.resid_min < summary.resid_median < 0 < summary.resid_max
    )


def test_compare_command_writes_no_leaderboard_on_convergence_failure(
    command, tmp_path, capsys
):
    output = tmp_path / "out"
    assert (
        command(
            "compare",
            write_csv_folder(tmp_path, sample(separable=True)),
            output,
            *CLI_OPTIONS,
        )
        == 1
    )
    assert "weight_down" in capsys.readouterr().err
    assert not (output / "leaderboard").exists()


def test_parquet_and_csv_leaderboards_match_despite_column_case_and_types(
    spark, command, tmp_path
):
    pdf = sample().astype({"b": "float32"}).astype({"b": "float64"})
    pdf.astype({"fraud": str, "b": "float32", "id": "int32"}).rename(
        columns=str.upper
    ).to_parquet(tmp_path / "rows.parquet")
    options = ["--strategies", "base", *CLI_OPTIONS]
    command("compare", write_csv_folder(tmp_path, pdf), tmp_path / "a", *options)
    command(
        "compare",
        tmp_path / "rows.parquet",
        tmp_path / "b",
        "--parquet-id",
        "ID",
        *options,
    )
    csv_row, parquet_row = (
        Comparison(spark, str(tmp_path / name)).leaderboard().first() for name in "ab"
    )
    assert (csv_row.auc, *csv_row.coefficients) == pytest.approx(
        (parquet_row.auc, *parquet_row.coefficients)
    )


def test_explain_command_writes_single_csv(spark, command, tmp_path):
    output = tmp_path / "out"
    options = ["--by-position", "--label", "Fraud"]
    assert (
        command("explain", write_csv_folder(tmp_path, sample()), output, *options) == 0
    )
    [csv_path] = output.glob("partial_dependence/*/*.csv")
    assert pd.read_csv(csv_path).var_name.value_counts().to_dict() == {"a": 10, "b": 10}
    assert (
        read_stored_table(spark, output / "detailed_dependence")
        .where("var_name = 'a'")
        .count()
        == 100
    )
    assert read_stored_table(spark, output / "coefficients").count() == 3
    [summary] = read_stored_table(spark, output / "summary").collect()
    assert (summary.df_null, summary.df_residual, summary.aic) == (
        399,
        397,
        summary.deviance + 6,
    )


def test_ingest_and_report_commands(spark, command, tiny_tables, tmp_path):
    args = [
        "ingest",
        write_csv_folder(tmp_path, sample()),
        tmp_path / "out",
        *CLI_OPTIONS,
    ]
    assert command(*args) == command(*args) == 0
    assert read_stored_table(spark, tmp_path / "out" / "rows").count() == 400
    assert command("report", "roc_auc", tiny_tables, "--output", tmp_path / "auc") == 0
    assert read_stored_table(spark, tmp_path / "auc").count() == 6


def test_restart_reruns_only_uncommitted_strategies(spark, tmp_path, monkeypatch):
    data = Labelled.of(create_dataframe(spark, sample()), LAYOUT)
    fitted = []
    original_fit = comparison.fit_strategies

    def spy_fit(data, strategies, seed):
        fitted.extend(strategies)
        return original_fit(data, strategies, seed)

    def fail_commit(*_):
        raise OSError("stopped before the commit")

    def run_comparison(*strategies):
        return Comparison(spark, str(tmp_path)).run(data, strategies)

    monkeypatch.setattr(comparison, "fit_strategies", spy_fit)
    run_comparison("base")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "create_marker", fail_commit)
        run_comparison("base", "undersample")
    leaderboard_df = run_comparison("base", "undersample")
    assert fitted == ["base", "undersample", "undersample"]
    assert dict(leaderboard_df["strategy", "finished_in_run"].collect()) == {
        "base": 1,
        "undersample": 2,
    }
    assert Comparison(spark, str(tmp_path)).read("curves").count() == 2 * 400

    files_before = set(tmp_path.rglob("*"))
    run_comparison("base", "undersample")
    assert len(fitted) == 3 and set(tmp_path.rglob("*")) == files_before


def test_committed_strategies_survive_crash(spark, tmp_path, monkeypatch):
    data = Labelled.of(create_dataframe(spark, sample()), LAYOUT)
    original_fit = comparison.fit_strategies

    def fail_on_smote(data, strategies, seed):
        if "smote" in strategies:
            raise OSError("the cluster went away")
        return original_fit(data, strategies, seed)

    monkeypatch.setattr(comparison, "fit_strategies", fail_on_smote)
    job = Comparison(spark, str(tmp_path))
    with pytest.raises(OSError):
        job.run(data, ["base", "smote", "weight_down"], together=1)
    runs = job.leaderboard()["strategy", "finished_in_run"].collect()
    assert dict(runs) == {"weight_down": 1, "base": 1}
    assert job.read("curves").count() == 2 * 400


def test_task_retries_do_not_change_results(spark, many_slices, settings, tmp_path):
    def fail_midway_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor went away")
            yield batch

    def compute_leaderboard(df, name):
        leaderboard_df = Comparison(spark, str(tmp_path / name)).run(
            Labelled.of(df, LAYOUT)
        )
        return np.array(
            leaderboard_df.orderBy("strategy")[
                "train_rows", "auc", "mean_prob"
            ].collect()
        )

    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    stable_df = create_dataframe(spark, sample()).coalesce(2)
    flaky_df = stable_df.mapInArrow(fail_midway_once, stable_df.schema)
    np.testing.assert_allclose(
        compute_leaderboard(flaky_df, "flaky"),
        compute_leaderboard(stable_df, "steady"),
        1e-12,
    )


def test_large_table_plans_produce_same_coefficients(spark, monkeypatch):
    def fit_coefficients():
        fits = fit_strategies(
            Labelled.of(create_dataframe(spark, sample()).coalesce(2), LAYOUT)
        )
        return [fit.coefficients for fit in fits.values()]

    expected = fit_coefficients()
    for limit in ("CACHE_BYTES_PER_CORE", "ROW_GROUP_ROWS", "BROADCAST_ROWS"):
        monkeypatch.setattr(frames, limit, 0)
    monkeypatch.setattr(
        type(spark.range(1)), "persist", lambda _: pytest.fail("rows were cached")
    )
    np.testing.assert_allclose(fit_coefficients(), expected, rtol=1e-10)


def test_changed_input_invalidates_stored_results(spark, tmp_path):
    job = Comparison(spark, str(tmp_path))
    pdf = sample()
    before = job.run(
        Labelled.of(create_dataframe(spark, pdf), LAYOUT), ["base", "weight_up"]
    ).first()
    pdf.loc[0, "a"] = -9.0
    [after] = job.run(
        Labelled.of(create_dataframe(spark, pdf), LAYOUT), ["base"]
    ).collect()
    assert after.auc < before.auc and job.read("curves").count() == 400


def test_validation_routes_each_row_to_usable_or_quarantine(spark, awkward, tmp_path):
    status_df = intake.split_training_rows(
        read_table(spark, awkward, "card_txns"), str(tmp_path)
    )
    usable_df = read_stored_table(spark, tmp_path / "usable")
    quarantine_df = read_stored_table(spark, tmp_path / "quarantine")
    assert usable_df.columns == ["txn_id", *PAYMENTS.features, "label"]
    combined_df = usable_df.select("txn_id", F.lit("usable")).union(
        quarantine_df["txn_id", "status"]
    )
    assert sorted(combined_df.collect()) == sorted(
        status_df["txn_id", "status"].collect()
    )


def test_merge_is_idempotent_and_ignores_stale_reports(spark, awkward, tmp_path):
    initial_df, feed_df, reports_df = (
        read_table(spark, awkward, name)
        for name in ("card_txns", "txn_feed", "label_reports")
    )

    def run_merge(report_batch_df):
        history = upkeep.get_or_create_history(initial_df, str(tmp_path), PAYMENTS)
        upkeep.merge_feed(history, feed_df, report_batch_df, PAYMENTS)
        return history.read().orderBy("txn_id").toArrow().to_pandas()

    first_result = run_merge(reports_df)
    assert set(PAYMENTS.features) < set(first_result.columns)
    assert run_merge(reports_df).equals(first_result)
    assert run_merge(reports_df.where("report_id < 500")).equals(first_result)
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).isEmpty()


def test_refresh_replaces_only_target_model_and_requires_convergence(spark, tmp_path):
    target_df, other_df = (
        model_terms(spark, name, LAYOUT.features, [1.0, 2.0, 3.0]) for name in "mo"
    )
    models = upkeep.get_or_create_models(target_df.union(other_df), str(tmp_path))
    with pytest.raises(ConvergenceError):
        upkeep.refresh_model(
            create_dataframe(spark, sample(separable=True)), LAYOUT, models, "m"
        )
    assert load_model(models.read(), LAYOUT.features, "m") == [1, 2, 3]

    changes_df = upkeep.refresh_model(
        create_dataframe(spark, sample()), LAYOUT, models, "m"
    ).orderBy("term")
    new_estimates = [row.new_estimate for row in changes_df.collect()]
    assert load_model(models.read(), LAYOUT.features, "m") == new_estimates != [1, 2, 3]
    assert load_model(models.read(), LAYOUT.features, "o") == [1, 2, 3]


def test_readme_lists_all_queries_and_example_runs(spark):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalogue() if f"`{name}`" not in readme] == []
    namespace = {"payments": create_dataframe(spark, sample())}
    exec(readme.split("```python")[1].split("```")[0], namespace)
    row_counts = [
        namespace[table].count()
        for table in ("leaderboard", "scores", "effects", "training")
    ]
    assert row_counts == [6, 400, 20, 720]
