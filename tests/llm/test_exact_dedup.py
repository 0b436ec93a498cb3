import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rarelens.llm import corpus, exact_dedup, queries
from rarelens.llm.perfect_hash import as_uint64_lanes, build_perfect_hash
from tests.llm.corpora import make_documents_df, sorted_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "in_history"]


@pytest.mark.parametrize("n", [0, 1, 2, 50, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(n):
    digests = as_uint64_lanes(
        pa.array([hashlib.sha256(b"%d" % i).digest() for i in range(n)], "binary")
    )
    table = build_perfect_hash(digests)
    assert np.array_equal(np.sort(table.slots(digests)), np.arange(n))
    assert 8 * len(table.bits) <= 4 * n + 64


def test_deduplicates_against_history_and_within_batch(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PROBES", 0.1)
    history_df = make_documents_df(
        spark, [(5, "a b"), (6, "a  b"), (7, "a\n\tb"), (8, None), (None, "x")]
    )
    batch_rows = [
        (1, " a   b"),
        (2, "ab"),
        (3, "new"),
        (4, "n e w"),
        (9, " "),
        (10, "x"),
        (11, "y"),
    ]
    result_df = exact_dedup.find_duplicates(
        make_documents_df(spark, batch_rows), exact_dedup.build_index(history_df)
    )
    assert sorted(map(tuple, result_df.select(*RESULT_COLUMNS).collect())) == [
        (1, 6, 2, False, True),
        (2, 6, 2, False, True),
        (3, 4, 2, False, False),
        (4, 4, 2, True, False),
        (9, 8, 1, False, True),
        (10, None, 1, False, True),
        (11, 11, 1, True, False),
    ]


def test_byte_comparison_detects_hash_collision(spark, monkeypatch):
    original_sha256 = corpus.sha256
    monkeypatch.setattr(
        corpus, "sha256", lambda text: original_sha256(F.left(text, F.lit(1)))
    )
    index = exact_dedup.build_index(make_documents_df(spark, [(1, "apple")]))
    result_df = exact_dedup.find_duplicates(
        make_documents_df(spark, [(2, "app le"), (3, "apricot")]), index
    )
    assert sorted(map(tuple, result_df.select(*RESULT_COLUMNS).collect())) == [
        (2, 1, 1, False, True),
        (3, 3, 1, True, False),
    ]


def reference_groups(rows):
    """Group rows by whitespace-free text, ordered by longest text, then lowest ID (nulls last)."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)):
        groups[(row[1] or "").translate(dict.fromkeys(b" \t\n\v\f\r"))].append(row[:2])
    return groups


@pytest.mark.parametrize("sieve_words", [1, 2**20])
def test_keeps_only_top_ranked_row_per_group(
    odd_docs, odd_rows, monkeypatch, sieve_words
):
    monkeypatch.setattr(corpus, "SIEVE_WORDS", sieve_words)
    deduped_df = exact_dedup.drop_exact_duplicates(
        odd_docs, exact_dedup.find_duplicates_within_corpus(odd_docs)
    )
    assert deduped_df.columns == odd_docs.columns
    expected = (group[0] for group in reference_groups(odd_rows).values())
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_exact_copies_matches_brute_force(spark, odd_folder, odd_rows):
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in reference_groups(odd_rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert sorted_rows(
        queries.exact_copies(spark, odd_folder).collect()
    ) == sorted_rows(expected)


def test_keep_id_comes_from_lookup_unless_a_duplicate_ranks_higher(spark, monkeypatch):
    original_look_up = exact_dedup._look_up
    corrupted_columns = {"winner_id": F.lit(-7).cast("long")}
    monkeypatch.setattr(
        exact_dedup,
        "_look_up",
        lambda *args: original_look_up(*args).withColumns(corrupted_columns),
    )
    docs_df = make_documents_df(
        spark, enumerate(["a b", "cd", "e", "f", "ab", "c d", "x", "x"])
    )
    actual = (
        exact_dedup.find_duplicates_within_corpus(docs_df).orderBy("doc_id").collect()
    )
    assert [row.keep_id for row in actual] == [-7, 5, -7, -7, -7, 5, 6, 6]
