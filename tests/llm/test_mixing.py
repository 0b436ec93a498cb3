import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from rarelens import ConvergenceError
from rarelens.frames import create_local_dataframe
from rarelens.llm import mixing, queries, topics
from rarelens.llm.mixing import Margin
from rarelens.llm.vocabularies import tokenizer_file
from tests.llm.corpora import make_documents_df, sorted_rows

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"aa": 0.5, "bb": 0.5},
    "topic": {"news": 0.7, "law": 0.3},
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a corpus with two thirds of its rows from one source, skewed towards one language."""
    return spark.range(0, 60_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id % 11)) AS text",
        "CASE WHEN id % 6 < 4 THEN 'web' WHEN id % 6 = 4 THEN 'books' END AS source",
        "if(pmod(hash(id), 10) < if(id % 6 < 4, 8, 4), 'aa', 'bb') AS lang",
        "if(pmod(hash(id, 1), 10) < 6, 'news', 'law') AS topic",
    )


def test_probabilities_match_reference_raking_and_sample_meets_targets(skewed):
    margins = {name: Margin(name, target) for name, target in TARGETS.items()}
    calibrated_pdf = (
        mixing.calibrate(skewed, margins, fill=0.3)
        .drop("text")
        .toPandas()
        .fillna("none")
    )
    strata_pdf = calibrated_pdf.groupby(list(TARGETS), as_index=False).agg(
        tokens=("n_tokens", "sum"), probability=("probability", "max")
    )
    target_shares = {
        n: {k or "none": v for k, v in target.items()} for n, target in TARGETS.items()
    }
    token_budget = (
        0.3 * calibrated_pdf.n_tokens[calibrated_pdf.source == "books"].sum() / 0.35
    )
    raked_tokens = strata_pdf.tokens.astype(float)
    for name in list(TARGETS) * 100:
        totals = raked_tokens.groupby(strata_pdf[name]).transform("sum")
        raked_tokens *= (
            token_budget * strata_pdf[name].map(target_shares[name]) / totals
        )
    np.testing.assert_allclose(
        strata_pdf.probability, raked_tokens / strata_pdf.tokens, rtol=0.01
    )
    sample_pdf = calibrated_pdf[calibrated_pdf.selected]
    for name, shares in target_shares.items():
        sampled_shares = sample_pdf.groupby(name).n_tokens.sum() / token_budget
        assert sampled_shares.to_dict() == pytest.approx(shares, rel=0.06)


def test_calibrate_and_mix_handle_edge_case_rows(odd_docs, odd_rows):
    calibrated_df = mixing.calibrate(odd_docs)
    assert "Python" not in calibrated_df._jdf.queryExecution().executedPlan().toString()
    rows = calibrated_df.collect()
    assert len(rows) == len(odd_rows) and all(0 <= row.probability <= 1 for row in rows)
    mixed_df = mixing.mix(odd_docs.repartition(5))
    assert mixed_df.columns == odd_docs.columns
    expected = [(row.doc_id, row.text, "extra") for row in rows if row.selected]
    assert 0 < len(expected) < len(rows)
    assert sorted_rows(
        mixed_df.select("doc_id", "text", "selected").collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("few_bytes", [0, 10**6])
def test_temperature_sampling_boost_is_capped(spark, monkeypatch, few_bytes):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", few_bytes)
    source_sizes = {"big": 6400, "small": 1600, "stray": 1}
    docs_df = make_documents_df(
        spark, [(n, "ww " * n, None, source) for source, n in source_sizes.items()]
    )
    result_df = mixing.calibrate(docs_df, {"source": Margin("source")}).select(
        "source", "probability"
    )
    # The 8001 tokens are split 80:40:1 (square roots of the sizes), with boosts capped at 1.5x.
    boosts = {"big": 8001 / 121 / 80, "small": 1.5, "stray": 1.5}
    assert dict(result_df.collect()) == pytest.approx(
        {k: 0.8 * v / 1.5 for k, v in boosts.items()}
    )


def test_calibrate_handles_infeasible_targets(spark):
    docs_df = make_documents_df(
        spark, [(1, "w", "aa", "web"), (2, "w", "bb", "books"), (3, "w", "aa", "spam")]
    )
    margins = {
        "source": Margin("source", {"web": 1, "books": 1, "absent": 5}),
        "lang": Margin("lang", {"aa": 9, "bb": 1}),
    }
    with pytest.raises(ConvergenceError, match="contradict"):
        mixing.calibrate(docs_df, margins)
    tempered_margins = {
        "source": Margin("source"),
        "lang": Margin("lang", {"aa": 1, "bb": 1}),
    }
    result_df = mixing.calibrate(docs_df, tempered_margins).orderBy("doc_id")
    books_row = result_df.collect()[1]
    assert (books_row.source_wanted, books_row.lang_wanted) == pytest.approx(
        (1 / 3, 0.5)
    )
    assert books_row.source_achieved == books_row.lang_achieved == pytest.approx(0.5)
    assert not books_row.targets_met
    result_df = mixing.calibrate(docs_df, {"source": margins["source"]}).select(
        "doc_id", "probability"
    )
    assert dict(result_df.collect()) == pytest.approx({1: 0.8, 2: 0.8, 3: 0})
    with pytest.raises(ValueError):
        mixing.calibrate(docs_df, {"source": Margin("source", {"absent": 1})})


def test_calibrate_uses_existing_token_count_and_topic_columns(spark):
    rows = [
        (1, "same", 300, "law"),
        (2, "same", 100, "news"),
        (3, "same", None, "news"),
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, n_tokens int, topic string"
    )
    result_df = mixing.calibrate(
        docs_df, {"topic": Margin("topic", {"law": 1, "news": 1})}, fill=0.9
    )
    assert result_df.orderBy("doc_id")[
        "topic", "n_tokens", F.round("probability", 9)
    ].collect() == [
        ("law", 300, 0.3),
        ("news", 100, 0.9),
        ("news", 0, 0.9),
    ]


def test_topics_are_most_frequent_key_terms(spark):
    texts = [
        "Glacier, the GLACIER and the moraine",
        "a glacier glacier",
        "volcano volcano",
    ]
    texts += ["冰川融化冰川"] * 2 + ["glacier once", "the the the", None]
    result_df = topics.with_topics(
        make_documents_df(spark, enumerate(texts)), n_topics=2
    ).orderBy("doc_id")
    expected = [
        "glacier",
        "glacier",
        "other",
        "冰川",
        "冰川",
        "glacier",
        "other",
        "other",
    ]
    assert [row.topic for row in result_df.collect()] == expected


def test_source_mixture_matches_reference_raking_within_job_limit(spark, small_tables):
    spark.sparkContext.setJobGroup("mixture", "the report on sample documents")
    result_pdf = (
        queries.source_mixture(spark, small_tables).toPandas().set_index("doc_id")
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("mixture")) <= 25
    docs_pdf = (
        pd.read_parquet(f"{small_tables}/documents.parquet")
        .set_index("doc_id")
        .loc[result_pdf.index]
    )

    def extract_key_term(text):
        counts = Counter(re.findall(r"[^\W\d_]{7,40}", text.lower()))
        return max(
            ((n, term) for term, n in counts.items() if n > 1), default=(0, None)
        )[1]

    top_terms = (
        docs_pdf.text.map(extract_key_term)
        .value_counts()
        .sort_index()
        .nlargest(32)
        .index
    )

    def assign_topic(text):
        return max(filter(text.count, top_terms[::-1]), key=text.count, default="other")

    docs_pdf["topic"] = docs_pdf.text.str.lower().map(assign_topic)
    assert (
        list(result_pdf.topic) == list(docs_pdf.topic) and result_pdf.targets_met.all()
    )

    weighted_tokens = tokens = np.ceil(docs_pdf.text.str.encode("utf-8").map(len) / 3)
    target_shares = {}
    global_key = np.zeros(len(docs_pdf))
    margin_specs = (
        ("source", 0.5, global_key),
        ("lang", 0.5, global_key),
        ("topic", 0.9, docs_pdf.lang),
    )
    for name, exponent, group_key in margin_specs:

        def normalise_boost(boost):
            before, after = (
                w.groupby(group_key).transform("sum")
                for w in (weighted_tokens, weighted_tokens * boost)
            )
            return boost * before / after

        group_totals = weighted_tokens.groupby([group_key, docs_pdf[name]]).transform(
            "sum"
        )
        weighted_tokens = weighted_tokens * normalise_boost(
            normalise_boost(group_totals ** (exponent - 1)).clip(upper=1.5)
        )
        target_shares[name] = (
            weighted_tokens.groupby(docs_pdf[name]).sum() / weighted_tokens.sum()
        )
    token_budget = 0.8 * min(
        (tokens.groupby(docs_pdf[n]).sum() / target).min()
        for n, target in target_shares.items()
    )
    weights = weighted_tokens / tokens * token_budget / tokens.sum()

    def compute_shares(name):
        return (tokens * weights.clip(upper=1)).groupby(
            docs_pdf[name]
        ).sum() / token_budget

    while any(
        (compute_shares(name) - target_shares[name]).abs().sum() > 1e-3
        for name in target_shares
    ):
        for name in list(target_shares) * mixing._SWEEPS_PER_JOB:
            weights *= docs_pdf[name].map(target_shares[name] / compute_shares(name))
    np.testing.assert_allclose(result_pdf.probability, weights.clip(upper=1))

    tokenizer = sentencepiece.SentencePieceProcessor(
        str(tokenizer_file(queries.COUNTING_TOKENIZER))
    )
    exact_counts = docs_pdf.text.map(lambda text: len(tokenizer.encode(text)))
    shares = (
        counts.groupby(docs_pdf.lang).sum() / counts.sum()
        for counts in (result_pdf.n_tokens, exact_counts)
    )
    np.testing.assert_allclose(*shares, rtol=0.06)
