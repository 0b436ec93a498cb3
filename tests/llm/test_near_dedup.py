"""Test near-duplicate clustering against a brute-force, all-pairs edit distance reference."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarelens.frames import create_local_dataframe
from rarelens.llm import components, near_dedup
from rarelens.llm.alignment import banded_edit_distance, within_edit_distance
from rarelens.llm.order_minhash import OrderMinHash, word_hashes
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    random_text,
    sorted_rows,
    words,
)


def edit_distance(a, b):
    token_ids = {}
    a, b = (
        [token_ids.setdefault(token, len(token_ids)) for token in sequence]
        for sequence in (a, b)
    )
    b, offsets = np.array(b, np.int32), np.arange(len(b) + 1, dtype=np.int32)
    costs = offsets.copy()
    for i, token in enumerate(a, 1):
        costs[1:], costs[0] = np.minimum(costs[1:] + 1, costs[:-1] + (b != token)), i
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs[-1])


def brute_force(rows):
    """Yield each row's ID, the smallest ID in its cluster, and the cluster size."""
    tokenized = [
        tuple(re.findall("[^ \t-\r]+", (row[1] or "").lower())) for row in rows
    ]
    shingles = [
        [tokens[i : i + 5] for i in range(max(1, len(tokens) - 4))]
        for tokens in tokenized
    ]
    shingle_counts, labels = list(map(Counter, shingles)), list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        min_len, max_len = sorted(map(len, (shingles[i], shingles[j])))
        min_overlap = max_len - max_len // 5
        if (
            labels[i] != labels[j]
            and min_len >= min_overlap
            and (shingle_counts[i] & shingle_counts[j]).total() >= min_overlap
        ):
            if edit_distance(shingles[i], shingles[j]) <= max_len // 5:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    for row, row_label in zip(rows, labels):
        member_ids = [
            other[0] for other, label in zip(rows, labels) if label == row_label
        ]
        yield row[0], min((i for i in member_ids if i is not None), default=None), len(
            member_ids
        )


def collect_clusters(docs_df):
    clusters_df = near_dedup.near_duplicate_classes(docs_df)
    return sorted_rows(clusters_df.select("doc_id", "class_id", "class_size").collect())


def compute_sketches(texts, minhash=OrderMinHash()):
    return minhash.sketch(*minhash.shingles(*word_hashes(pa.array(texts))))


def sketch_similarity(a, b):
    sketches = compute_sketches([a, b], OrderMinHash(picks=2, sketches=1000))
    return (sketches[0] == sketches[1]).mean()


SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


@settings(deadline=None, max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 14))
def test_banded_edit_distance_matches_full_dp(a, b, limit):
    distance = edit_distance(a, b)
    assert within_edit_distance(np.array(a), np.array(b), limit) == (distance <= limit)
    if 0 <= len(a) - len(b) <= limit:
        banded_distance = banded_edit_distance(a, b, limit)
        assert (
            banded_distance == distance
            if distance <= limit
            else banded_distance >= distance
        )


def test_band_widens_for_large_alignment_shift():
    a = np.arange(6000)
    b = np.concatenate([a[:100], a[500:5900], -a[1:401], a[5900:]])
    assert within_edit_distance(a, b, 800) and not within_edit_distance(a, b, 799)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(2)
    first = random_text(rng, 400)
    second = random_text(rng, 400)
    assert sketch_similarity(f"{first} {second}", f"{first}\n{second}".upper()) == 1
    # Standard MinHash would score both of these pairs as nearly identical.
    assert 0.4 < sketch_similarity(f"{first} {second}", f"{second} {first}") < 0.6
    assert 0.18 < sketch_similarity(first, f"{first} {first}") < 0.32


@pytest.mark.parametrize(
    "size, changed", [(9, [8]), (29, [14]), (204, range(10, 200, 25))]
)
def test_all_pairs_at_similarity_threshold_become_candidates(size, changed):
    rng, texts = random.Random(3), []
    for _ in range(1000):
        original = words(rng, size)
        edited = ["new" if i in changed else word for i, word in enumerate(original)]
        texts += [" ".join(original), " ".join(edited)]
    assert list(brute_force(list(enumerate(texts[:2])))) == [(0, 0, 2), (1, 0, 2)]
    sketches = compute_sketches(texts)
    assert (sketches[::2] == sketches[1::2]).any(axis=1).all()


@pytest.mark.parametrize("task_links", [1, 1000])
def test_connected_components_on_path_and_star_graphs(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    path_nodes = random.Random(4).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path_nodes),
        *((500, i) for i in range(100, 160)),
        (7, 7),
        (900, 900),
    ]
    edges_df = create_local_dataframe(
        spark, edges * 2, "node long, other long"
    ).repartition(8)
    roots_df = components.connected_components(edges_df)
    expected = [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in [*range(101, 160), 500]
    ]
    assert sorted(map(tuple, roots_df.collect())) == expected


def test_clusters_and_deduplicates_edge_case_rows(odd_docs, odd_rows):
    expected = list(brute_force(odd_rows))
    assert collect_clusters(odd_docs) == sorted_rows(expected)
    deduped_df = near_dedup.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    row_counts = Counter((class_id, size) for _, class_id, size in expected)
    representative_ids = [
        (class_id,)
        for (class_id, size), n in row_counts.items()
        for _ in range(n // size)
    ]
    assert sorted_rows(deduped_df.select("doc_id").collect()) == sorted_rows(
        representative_ids
    )


def test_tiled_comparison_recovers_edges_missed_by_leader_pass(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", 3000)
    original_fn = near_dedup._links_to_leaders
    edge_filter = "xxhash64(node) % 3 != 0"
    monkeypatch.setattr(
        near_dedup,
        "_links_to_leaders",
        lambda *args: original_fn(*args).filter(edge_filter),
    )
    rng = random.Random(6)
    template = random_text(rng, 60)
    frequent_text = random_text(rng, 80)
    templated_texts = [f"{template} {random_text(rng, 25)}" for _ in range(30)]
    texts = templated_texts + [
        apply_random_edits(rng, text, 3)
        for text in templated_texts[:10]
        for _ in range(2)
    ]
    texts += [apply_random_edits(rng, frequent_text, 3) for _ in range(60)]
    rows = list(zip(rng.sample(range(999), len(texts)), texts))
    assert collect_clusters(make_documents_df(spark, rows)) == sorted_rows(
        brute_force(rows)
    )


def test_texts_sharing_only_one_passage_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", 250)
    captured_inputs = []
    original_fn = near_dedup._links_in_tiles
    monkeypatch.setattr(
        near_dedup,
        "_links_in_tiles",
        lambda *args: captured_inputs.append(args[0]) or original_fn(*args),
    )
    rng = random.Random(7)
    shared_passage = random_text(rng, 100)
    rows = [(i, f"{shared_passage} {random_text(rng, 40, 'bb')}") for i in range(400)]
    assert collect_clusters(make_documents_df(spark, rows)) == sorted_rows(
        (i, i, 1) for i in range(400)
    )
    assert captured_inputs[0].isEmpty()


def test_clusters_match_brute_force_on_sample_documents(spark, tiny_tables):
    docs_df = spark.read.parquet(f"{tiny_tables}/documents.parquet")
    assert collect_clusters(docs_df) == sorted_rows(brute_force(docs_df.collect()))
