"""Check that streams match the batch result after incremental input and crash recovery."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from rarelens import PAYMENTS
from rarelens.sources import folders, saved_models, tables
from rarelens.sources.tables import read_table, stream_table
from rarelens.streaming import refitting, scoring, verdicts
from tests import awkward_tables
from tests import brute_force as plain

TABLES = awkward_tables.make_tables()
NUM_BATCHES = 3


class StreamingWorkspace:
    """Manage the landing and output directories for a streaming test."""

    def __init__(self, spark, base_dir, full_data_dir, monkeypatch):
        self.spark = spark
        self.whole = full_data_dir
        self.monkeypatch = monkeypatch
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.landing.mkdir()
        self.terms = read_table(spark, full_data_dir, "model_terms")

    def stream(self, table_name):
        return stream_table(self.spark, str(self.landing), table_name)

    def land(self, table_name, rows, batch_id):
        table_dir = self.landing / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        awkward_tables.write_table(table_name, rows, table_dir / f"{batch_id}.parquet")

    def land_tables(self, batch_id):
        for table_name in ("txn_feed", "label_reports"):
            self.land(table_name, TABLES[table_name][batch_id::NUM_BATCHES], batch_id)

    def land_csv(self, batch_id):
        lines = sorted(TABLES["txn_csv_lines"], key=lambda line: line["line_no"])
        for index, file_name in enumerate(
            sorted({line["file_name"] for line in lines})
        ):
            if index % NUM_BATCHES == batch_id:
                text = "\n".join(
                    line["line_text"]
                    for line in lines
                    if line["file_name"] == file_name
                )
                staging_path = self.landing / f".{index}.uploading"
                staging_path.write_text(text, encoding="utf-8")
                staging_path.rename(self.landing / f"{index}.csv")

    def crash(self, start_query, commit_first):
        """Run the stream and inject a failure just before or just after its first commit."""
        create_marker = folders.create_marker

        def inject_failure(*args):
            if commit_first:
                create_marker(*args)
            raise OSError("the machine went away")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(folders, "create_marker", inject_failure)
            start_query().awaitTermination()

    def feed(self, write_batch, start_query):
        for batch_id in range(NUM_BATCHES):
            write_batch(batch_id)
            if batch_id == 1:
                self.crash(start_query, commit_first=False)
                self.crash(start_query, commit_first=True)
            start_query().awaitTermination()

    def check(self, result_df, query_name, ignore=()):
        expected = plain.run_sql(
            self.whole, plain.REFERENCE_SQL[query_name]
        ).drop_columns(list(ignore))
        plain.assert_same_rows(
            result_df.select(expected.column_names).toArrow(), expected
        )


@pytest.fixture
def site(spark, tmp_path, awkward, monkeypatch, settings):
    settings("spark.sql.shuffle.partitions", "2")
    return StreamingWorkspace(spark, tmp_path, awkward, monkeypatch)


def test_bulk_duplicates_are_dropped_before_shuffle(spark, site):
    site.land("txn_feed", TABLES["txn_feed"][:1] * 25_000, 0)
    feed_df = site.stream("txn_feed")
    query = scoring.start_scoring(
        feed_df, PAYMENTS, site.terms, "champion", site.output
    )
    query.awaitTermination()
    assert scoring.scores(spark, site.output).read().count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        <= 2
    )


def test_batch_without_valid_labels_leaves_counts_unchanged(spark, site):
    report = {
        "report_id": 1,
        "txn_id": 5,
        "reported_at": awkward_tables.START_TIME,
        "class": 1,
    }
    for batch_id, rows in enumerate(
        [[report], [report | {"report_id": 2, "class": 9}]]
    ):
        site.land("label_reports", rows, batch_id)
        reports_df = site.stream("label_reports")
        verdicts.start_verdict_upserts(
            reports_df, PAYMENTS, site.output
        ).awaitTermination()
        assert verdicts.compute_verdict_balance(spark, site.output).collect() == [
            (1, 1, 0, 1.0)
        ]


def test_refitting_publishes_only_after_convergence_and_reweights_earlier_rows(
    spark, site
):
    def start_query():
        return refitting.start_refitting(
            site.stream("card_txns"), PAYMENTS, site.output
        )

    rows = TABLES["card_txns"]
    model_table = refitting.get_published_model(spark, site.output)
    site.land("card_txns", rows[:25], "too few")
    start_query().awaitTermination()
    assert not model_table.exists()

    site.feed(
        lambda i: site.land("card_txns", rows[25 + i :: NUM_BATCHES], i), start_query
    )
    refitting.publish_exact_model(spark, PAYMENTS, site.output)
    x, y = plain.split_features_and_labels(plain.history(site.whole))
    published_terms = model_table.read().toPandas().set_index("term").loc[plain.TERMS]
    assert set(published_terms.train_rows) == {len(y)}
    expected = plain.irls(x, y, plain.class_weights(y, "weight_down"))[0]
    np.testing.assert_allclose(published_terms.estimate, expected, rtol=1e-7)


def test_backlog_triggers_exact_refit_only_when_row_count_doubles(
    spark, site, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    publish_calls = []
    original_publish = refitting._publish
    monkeypatch.setattr(
        refitting,
        "_publish",
        lambda *args: publish_calls.append(args[2:5]) or original_publish(*args),
    )
    rows = [row for row in TABLES["card_txns"] if row["class"] in (0, 1)]
    for batch_id in range(7):
        site.land(
            "card_txns", rows[batch_id * 40 :] + rows[40 : batch_id * 40 + 60], batch_id
        )
    refitting.start_refitting(
        site.stream("card_txns"), PAYMENTS, site.output
    ).awaitTermination()
    refitting.publish_exact_model(spark, PAYMENTS, site.output)
    sizes, exact_flags, models = zip(*publish_calls)
    assert (
        len(exact_flags) == 8
        and sum(exact_flags[:7]) <= 3
        and exact_flags[6:] == (False, True)
    )
    assert sizes[6] == sizes[7] and list(sizes[:7]) == sorted(set(sizes))
    np.testing.assert_allclose(models[6], models[7], atol=0.01)


def test_score_monitor_uses_rocksdb_and_shares_deduplication_state_across_models(
    site, monkeypatch
):
    monkeypatch.setattr(saved_models, "MODELS_PER_SCAN", 1)
    site.spark = site.spark.newSession()
    site.land_tables(0)
    query = scoring.start_score_monitor(
        site.stream("txn_feed"), PAYMENTS, site.terms, site.output
    )
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert sorted(op.operatorName for op in state_operators) == [
        "dedupe",
        "stateStoreSave",
    ]
    assert all("rocksdbSstFileSize" in op.customMetrics for op in state_operators)
