import hashlib
import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from rarelens.llm import queries
from rarelens.llm.corpus import store
from rarelens.llm.vocabularies import tokenizer_file
from rarelens.sources.folders import exists
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    random_text,
    sorted_rows,
    write_documents,
)

REPORTS = [
    queries.page_main_texts,
    queries.near_duplicates,
    queries.document_languages,
    queries.repeated_bytes,
    queries.document_token_counts,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.exact_copies,
    queries.source_mixture,
    queries.tokenizer_alignment,
    queries.source_divergences,
    queries.personal_data_spans,
]
QUERIES_WITH_SQL = {
    "passages": (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    "copies": (queries.exact_copies, queries.EXACT_COPIES_SQL),
    "divergences": (queries.source_divergences, queries.SOURCE_DIVERGENCES_SQL),
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_folder"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reports_match_reference_sql(spark, request, name, tables):
    (report, statement), folder = QUERIES_WITH_SQL[name], request.getfixturevalue(
        tables
    )
    database = duckdb.connect()
    database.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = database.sql(statement)
    actual = report(spark, folder)
    assert actual.columns == expected.columns
    assert sorted_rows(actual.collect()) == sorted_rows(expected.fetchall())


def test_token_reports_match_reference_tokenizers(spark, odd_folder, odd_rows):
    encoder = Tokenizer.from_file(str(tokenizer_file(queries.ENCODING_TOKENIZER)))
    counter = sentencepiece.SentencePieceProcessor(
        str(tokenizer_file(queries.COUNTING_TOKENIZER))
    )
    round_trips, counts = [], []
    for doc_id, text in ((row[0], row[1] or "") for row in odd_rows):
        ids = encoder.encode(text, add_special_tokens=False).ids
        n_tokens = len(counter.encode(text))
        hash_inputs = " ".join(map(str, ids)), encoder.decode(
            ids, skip_special_tokens=False
        )
        round_trips.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 4096))
    for report, expected in (queries.token_round_trip, round_trips), (
        queries.document_token_counts,
        counts,
    ):
        assert sorted_rows(report(spark, odd_folder).collect()) == sorted_rows(expected)


def test_empty_tables_give_empty_results(spark, empty_folder):
    jobs = [corpus_pipeline.run, *REPORTS]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark.newSession(), empty_folder).collect(), jobs
        )
        assert list(results) == [[]] * len(jobs)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(8)
    clean = [
        (i, random_text(rng, 80, lang), lang, "web" if i % 3 else None)
        for i, lang in enumerate(["aa", "bb"] * 40)
    ]
    clean += [
        (80, random_text(rng, 12_000), None, "web"),
        (None, random_text(rng, 80), "aa", "web"),
    ]
    rejects = [(100, None, "aa"), (101, ""), (102, "12 - 34", "bb")]
    exact_dups = [
        clean[0],
        clean[0],
        (110, *clean[1][1:]),
        (111, clean[2][1].replace(" ", "", 1)),
    ]
    # Two edits and a new last word change at most 11 of 77 shingles; twelve edits change too many
    # to count as a near-duplicate.
    near_dups = [
        (120 + i, apply_random_edits(rng, clean[i][1], 2) + " ka") for i in range(5)
    ]
    clean.append((130, apply_random_edits(rng, clean[7][1], 12)))
    docs = input_df = make_documents_df(spark, clean + rejects + exact_dups + near_dups)

    stage_doc_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, "unused"))
        stage_doc_ids.append(sorted_rows(docs.select("doc_id").collect()))
    expected_by_stage = (clean + exact_dups + near_dups, clean + near_dups, clean)
    assert stage_doc_ids[:3] == [
        sorted_rows(row[:1] for row in rows) for rows in expected_by_stage
    ]
    assert stage_doc_ids[3] == stage_doc_ids[4] and set() < set(stage_doc_ids[3]) < set(
        stage_doc_ids[2]
    )
    encoder = Tokenizer.from_file(str(tokenizer_file(queries.ENCODING_TOKENIZER)))
    texts = {row[0]: row[1] for row in clean}
    for row in docs.collect():
        assert row.token_ids == encoder.encode(texts[row.doc_id]).ids
        assert row.decoded == encoder.decode(row.token_ids, skip_special_tokens=False)


def test_downstream_stages_handle_null_blank_and_duplicate_rows(spark):
    text = random_text(random.Random(9), 9000)
    rows = [
        (3, None),
        (2, ""),
        (4, " "),
        (None, None),
        (None, text),
        (5, text),
        (5, text),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text, None, text and "web") for doc_id, text in rows]
    )
    with ThreadPoolExecutor(4) as pool:
        stages = (stage for _, stage in corpus_pipeline.STAGES[1:])
        results = list(
            pool.map(lambda stage: stage(spark, docs, "unused").collect(), stages)
        )
    exact_dedup_ids, near_dedup_ids, mixture_ids, encoded_ids = (
        [row.doc_id for row in result] for result in results
    )
    assert (
        sorted(exact_dedup_ids) == [4, 5]
        and sorted(near_dedup_ids) == [2, 5]
        and len(encoded_ids) == len(rows)
    )
    assert not {2, 3} & set(mixture_ids) and mixture_ids.count(5) in (0, 2)
    assert sorted(row.n_tokens > 0 for row in results[3]) == [False] * 4 + [True] * 3
    assert {row.selected for result in results for row in result} == {"extra"}


def test_failed_run_resumes_and_removes_temp_files(spark, monkeypatch, tmp_path):
    input_counts, stage_files = [], []

    def flaky_stage(spark, docs, folder):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise RuntimeError("made-up crash")
        stored_df = store(docs.limit(input_counts[-1] - 1))
        stage_files.extend([*docs.inputFiles(), *stored_df.inputFiles()])
        return stored_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    folder = write_documents([(i, "a") for i in range(5)], tmp_path)
    output = f"{tmp_path}/out"
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, output)
    assert corpus_pipeline.run(spark, folder, output).count() == 3 and input_counts == [
        5,
        4,
        4,
    ]
    write_documents([(i, "b") for i in range(5)], tmp_path)
    assert corpus_pipeline.run(spark, folder, output).first().text == "b"
    assert corpus_pipeline.run(spark, folder).count() == 3
    assert not any(
        exists(spark, file) for file in stage_files if str(tmp_path) not in file
    )
