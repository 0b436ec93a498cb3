import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarelens.llm import divergence, terms
from rarelens.llm.pattern_tree import build_pattern_tree
from tests.llm.corpora import make_documents_df, random_text, sorted_rows


def reference_audit(rows, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        tokens = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(tokens)
        doc_freqs[lang or ""].update(set(tokens))
    for lang, counts_by_source in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]

        def compute_rates(counts):
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }

        def chi_square_by_term(p, q):
            return {term: (p[term] - q[term]) ** 2 // q[term] for term in vocabulary}

        q = compute_rates(sum(counts_by_source.values(), Counter()))
        for source, counts in counts_by_source.items():
            p, other_sources = compute_rates(counts), set(counts_by_source) - {source}
            divergences = {
                o.encode(): sum(
                    chi_square_by_term(p, compute_rates(counts_by_source[o])).values()
                )
                for o in other_sources
            }
            overrepresented = {
                t: score
                for t, score in chi_square_by_term(p, q).items()
                if counts[t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", divergences, None),
                ("term", overrepresented, top_terms),
            ):
                ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[
                    :limit
                ]
                for rank, (item, value) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), value, rank


@pytest.mark.parametrize("block_sources", [3, 128])
def test_audit_sources_matches_brute_force(spark, monkeypatch, odd_rows, block_sources):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block_sources)
    monkeypatch.setattr(terms, "CHUNK_BYTES", 1000 * block_sources)
    rng = random.Random(4)
    rows = odd_rows + [
        (i, random_text(rng, 60), "aa", f"site {i % 11}") for i in range(50)
    ]
    rows += [
        (1, None, "aa", "silent"),
        (2, "once", "rare", "x"),
        (3, "12", "rare", "y"),
    ]
    rows += [(4, "Éa ÉA éa ～ 🙂 a_b@c[d", "case", "x")] * 3 + [(5, "a", "case", "")]
    rows += [(6, "only", "one term", source) for source in "xyy"]
    actual = divergence.audit_sources(
        make_documents_df(spark, rows), top_terms=7
    ).collect()
    assert sorted_rows(actual) == sorted_rows(reference_audit(rows, 7))
    assert ("rare", "x", "pair", "y", 0, 1) in actual


def test_scaled_rate_is_exact_for_large_counts(spark):
    n, total = 7 * 10**12 + 1, 9 * 10**13
    counts_df = spark.sql(f"SELECT {n} AS n, {total} AS total, 5 AS size")
    [rate] = counts_df.select(divergence._scaled_rate("n", "total")).first()
    assert rate == 1 + 10**9 * (n + 1) // (total + 5)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 5), min_size=1), st.integers(1, 9)), min_size=1
    )
)
def test_pattern_tree_has_one_node_per_prefix_and_counts_all_pairs(weighted_itemsets):
    rows = [sorted(row) for row, _ in weighted_itemsets]
    weights = [weight for _, weight in weighted_itemsets]
    items = np.concatenate(rows)
    tree = build_pattern_tree(
        items, np.array([len(row) for row in rows]), np.array(weights)
    )
    assert len(tree.parent) == len(
        {tuple(row[: i + 1]) for row in rows for i in range(len(row))}
    )
    actual, expected = Counter(), Counter()
    for nodes, ancestors in tree.lineages():
        for node, ancestor in zip(nodes, ancestors):
            actual[items[tree.entry[ancestor]], items[tree.entry[node]]] += tree.weight[
                node
            ]
    for row, weight in zip(rows, weights):
        expected.update(dict.fromkeys(itertools.combinations(row, 2), weight))
    assert actual == expected
