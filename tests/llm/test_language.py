import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelens.llm import language, queries
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    random_text,
    sorted_rows,
    write_documents,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, 400, lang), lang) for i in range(12) for lang in SYLLABLES
    ]
    invalid_rows = [
        (0, None, "aa"),
        (0, "123", "digits"),
        (0, "unlabelled", None),
        (0, "x", "und"),
    ]
    return language.fit_language_model(make_documents_df(spark, rows + invalid_rows))


def test_estimates_language_shares_in_multilingual_documents(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rng = random.Random(2)
    mixtures = [
        {"bb": 3},
        {"aa": 300},
        {"aa": 90, "cc": 210},
        {"aa": 60, "bb": 150, "cc": 90},
    ]
    texts = [
        " ".join(random_text(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    # A single foreign word does not outweigh the penalty for adding a second language.
    texts, mixtures = [*texts, f"{random_text(rng, 500)} ung"], [*mixtures, {"aa": 1}]
    predictions_df = language.identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    for row, mixture in zip(predictions_df.collect(), mixtures, strict=True):
        expected_shares = {
            lang: n / sum(mixture.values()) for lang, n in mixture.items()
        }
        assert row.languages == pytest.approx(expected_shares, abs=0.02)
        assert row.lang_pred == max(mixture, key=mixture.get)
        assert row.score == pytest.approx(max(expected_shares.values()), abs=0.02)


def test_edge_case_predictions_are_independent_of_partitioning(
    odd_docs, odd_rows, model
):
    def collect_predictions(docs_df):
        predictions_df = language.identify_languages(docs_df, model)
        return sorted_rows(
            predictions_df.select("text", "lang_pred", "score").collect()
        )

    predictions = collect_predictions(odd_docs)
    assert predictions == collect_predictions(
        odd_docs.select("text").repartition(7)
    ) and len(predictions) == len(odd_rows)
    for text, lang_pred, score in predictions:
        assert (
            (lang_pred == "und")
            == (not any(map(str.isalpha, text or "")))
            == (score == 0)
        )
        assert 0 <= score <= 1


def test_filter_drops_low_scores_and_fills_missing_labels(spark, model):
    rng = random.Random(3)
    mixed_text = " ".join(random_text(rng, 100, lang) for lang in SYLLABLES)
    docs_df = make_documents_df(
        spark,
        [
            (1, random_text(rng, 30, "cc")),
            (2, "42"),
            (3, None, "aa"),
            (4, mixed_text, "aa"),
        ],
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.select("doc_id", "lang", "score").collect() == [
        (1, "cc", "extra")
    ]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    )
    assert predictions_df.select("lang_pred", "score", "languages").collect() == [
        ("und", 0.0, {})
    ]


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    rng = random.Random(4)
    # Each synthetic language uses a disjoint set of five Han characters.
    alphabets = {
        f"l{i}": [chr(0x4E00 + 5 * i + j) for j in range(5)] + [" "] for i in range(250)
    }
    train_rows, test_rows = (
        [
            (0, "".join(rng.choices(letters, k=200)), lang)
            for lang, letters in alphabets.items()
        ]
        for _ in range(2)
    )
    model = language.fit_language_model(make_documents_df(spark, train_rows))
    assert (
        len(model.languages) == 250 and model.counts.size <= language.MAX_MODEL_COUNTS
    )
    predictions_df = language.identify_languages(
        make_documents_df(spark, test_rows), model
    )
    assert predictions_df.filter("lang != lang_pred").isEmpty()


def test_language_selection_matches_exhaustive_em_search():
    rng = np.random.default_rng(6)
    doc_lengths = np.array([3, 40, 150, 400] * 5)
    # Use four similar synthetic languages so that EM needs many iterations to converge.
    word_probs = rng.dirichlet(np.full(60, 1.5), 4)
    documents = [
        rng.choice(60, n, p=rng.dirichlet([0.4] * 4) @ word_probs) for n in doc_lengths
    ]
    token_log_probs = np.log(word_probs[:, np.concatenate(documents)])
    inferred_shares, _ = language._infer_language_shares(
        token_log_probs, doc_lengths, np.zeros((4, 1)), penalty=1.0
    )
    for word_ids, shares in zip(documents, inferred_shares.T):
        mixtures = np.array(list(itertools.product([0.0, 1.0], repeat=4))[1:])
        for _ in range(2000):
            mixtures *= (
                (1 / (mixtures @ word_probs[:, word_ids]))
                @ word_probs[:, word_ids].T
                / len(word_ids)
            )
        log_likelihoods = np.log(mixtures @ word_probs[:, word_ids]).sum(axis=1)
        penalties = np.log1p(len(word_ids)) * np.bitwise_count(np.arange(1, 16))
        expected = mixtures[np.argmax(log_likelihoods - penalties)]
        assert list(shares > 0) == list(expected > 0) and shares == pytest.approx(
            expected, abs=0.005
        )
    assert {1, 2, 3} <= set(np.count_nonzero(inferred_shares, axis=0))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {i for i in range(40) if zlib.crc32(str(i).encode()) % 4 == 2}
    rows = [
        (i, "жами", "cc") if i in held_out_ids else (i, "kami", "aa") for i in range(40)
    ]
    predictions = queries.document_languages(
        spark, write_documents(rows, tmp_path)
    ).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    assert {row.lang_pred for row in predictions} == {"aa"}


def test_held_out_accuracy_on_sample_documents(spark, small_tables):
    labels_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    predictions_df = (
        queries.document_languages(spark, small_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.agg(F.expr("avg(int(lang_pred = lang))")).first()[0] > 0.98
