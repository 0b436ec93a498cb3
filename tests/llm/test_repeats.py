"""Test word-level and byte-level substring deduplication against a brute-force reference."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarelens.llm import corpus, queries, repeats
from rarelens.llm.substring_dedup import FixedBlocks, remove_repeated_passages
from rarelens.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tests.llm.corpora import make_documents_df, random_text, sorted_rows


def brute_force(rows, window, by_words):
    """Yield each row's ID, word or byte count, removed count, removed spans and remaining text."""
    texts = [row[1] or "" for row in rows]
    sequences = [
        tuple(re.findall("[^ \t-\r]+", text)) if by_words else text.encode()
        for text in texts
    ]
    docs_with_id = [
        (row[0], units) for row, units in zip(rows, sequences) if row[0] is not None
    ]
    first_doc_by_window = {}
    for doc_id, units in sorted(docs_with_id):
        for i in range(len(units) - window + 1):
            first_doc_by_window.setdefault(units[i : i + window], doc_id)
    for (doc_id, *_), units in zip(rows, sequences):
        removed = [False] * len(units)
        for i in range(len(units) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[units[i : i + window]] < doc_id
            ):
                removed[i : i + window] = [True] * window
        mask = "".join("x" if is_removed else "." for is_removed in removed)
        remaining = list(
            itertools.compress(units, (not is_removed for is_removed in removed))
        )
        spans = [match.span() for match in re.finditer("x+", mask)]
        yield doc_id, len(units), sum(removed), spans, (
            " ".join(remaining) if by_words else bytes(remaining)
        )


def collect_removal_results(docs, window, by_words):
    if by_words:
        result, size_col, content_col = (
            remove_repeated_passages(docs, window),
            "n_words",
            "kept_text",
        )
    else:
        result, size_col, content_col = (
            remove_repeated_bytes(docs, window),
            "n_bytes",
            "kept_bytes",
        )
    assert {"row", "route", "with.dot"} < set(result.columns)
    rows = result.select(
        "doc_id", size_col, "n_removed", "spans", content_col
    ).collect()
    return [
        (*row[:3], [tuple(span) for span in row.spans], row[content_col])
        for row in rows
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 3, 2**30]), max_size=80))
def test_difference_cover_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected
    mask = np.random.default_rng(sum(symbols)).random(len(symbols)) < 0.3
    sparse_suffix_array = build_suffix_array(np.array(symbols, np.int64), mask)
    assert sparse_suffix_array.tolist() == [start for start in expected if mask[start]]


@pytest.mark.parametrize("n", range(1, 30))
def test_difference_cover_on_one_repeated_symbol(n):
    assert build_suffix_array(np.ones(n, np.int64)).tolist() == list(reversed(range(n)))


@pytest.mark.parametrize(
    "window, by_words", [(50, False), (9, False), (13, True), (4, True)]
)
def test_dedup_matches_brute_force_on_edge_cases(odd_docs, odd_rows, window, by_words):
    expected = brute_force(odd_rows, window, by_words)
    assert sorted_rows(
        collect_removal_results(odd_docs, window, by_words)
    ) == sorted_rows(expected)


def test_removes_passages_seen_in_earlier_documents(spark):
    rows = [(1, "a b c d e"), (2, "x b c d y c d e"), (3, "d y c  q a b")]
    assert sorted(
        collect_removal_results(make_documents_df(spark, rows), 3, by_words=True)
    ) == [
        (1, 5, 0, [], "a b c d e"),
        (2, 8, 6, [(1, 4), (5, 8)], "x y"),
        # "d y c" is a duplicate even though two of those words are also removed from document 2.
        (3, 6, 3, [(0, 3)], "q a b"),
    ]


@pytest.mark.parametrize("window, by_words", [(50, False), (13, True)])
def test_dedup_matches_brute_force_with_many_duplicates_and_skewed_anchors(
    spark, monkeypatch, window, by_words
):
    for name, value in {
        "MIN_CROWD": 5,
        "SHARD_PIECES": 12,
        "BUCKET_ANCHORS": 60,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(repeats, "FAN_OUT", 4)
    rng = random.Random(1)
    shared_line = random_text(rng, 8)
    duplicate_text = random_text(rng, 30)
    endings = [random_text(rng, 7) for _ in range(40)]
    texts = [
        f"{random_text(rng, rng.randint(0, 9))} {shared_line} {rng.choice(endings)}"
        for _ in range(160)
    ]
    texts += [
        f"{random_text(rng, 3)} " + "la di da " * rng.randint(5, 60) + shared_line
        for _ in range(40)
    ]
    rows = list(zip(rng.sample(range(999), 280), texts + [duplicate_text] * 80))
    actual = collect_removal_results(
        make_documents_df(spark, rows, partitions=16), window, by_words
    )
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, window, by_words))


def test_shuffle_packs_many_anchors_per_row_at_terabyte_bucket_count(
    spark, monkeypatch
):
    class ShuffleIntercepted(Exception):
        pass

    def measure_anchors_per_row(packed_df, *_):
        raise ShuffleIntercepted(
            packed_df.selectExpr("avg(length(cell))").first()[0]
            / repeats._ANCHOR.itemsize
        )

    monkeypatch.setattr(corpus, "map_shards", measure_anchors_per_row)
    rng = random.Random(2)
    n_buckets = 10**12 // FixedBlocks.bytes_per_anchor // repeats.BUCKET_ANCHORS
    texts = make_documents_df(
        spark, [(i, random_text(rng, 1500)) for i in range(100)], 1
    ).select("doc_id", "text")
    with pytest.raises(ShuffleIntercepted) as exc_info:
        repeats._find_shared_anchors(texts, FixedBlocks(13), n_buckets)
    assert exc_info.value.args[0] > 100


def test_unsharded_suffix_array_matches_brute_force(spark, odd_rows):
    rows = [row for row in odd_rows if len(row[1] or "") < 700]
    actual = remove_repeated_bytes(make_documents_df(spark, rows), 9, sharded=False)
    actual = actual.select("doc_id", "n_bytes", "n_removed", "kept_bytes").collect()
    expected = ((*row[:3], row[4]) for row in brute_force(rows, 9, by_words=False))
    assert sorted_rows(actual) == sorted_rows(expected)


def test_repeated_bytes_report_matches_brute_force(spark, tiny_tables):
    rows = spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()
    expected = [
        (doc_id, size, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, size, n_removed, spans, kept_bytes in brute_force(
            rows, 50, by_words=False
        )
    ]
    assert sorted_rows(
        queries.repeated_bytes(spark, tiny_tables).collect()
    ) == sorted_rows(expected)
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)
