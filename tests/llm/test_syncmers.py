import random

import pytest
from pyspark.sql import functions as F

from rarelens.frames import create_local_dataframe
from rarelens.llm import syncmers
from tests.llm.corpora import random_text

K, S = syncmers.KMER_WORDS, syncmers.SMER_WORDS


def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark):
    rng = random.Random(1)
    texts = [(random_text(rng, 400),), (" ".join(rng.choices("ab", k=200)),)]
    smers = F.expr("transform(sequence(0, size(w) - 2), i -> xxhash64(w[i], w[i + 1]))")
    docs = syncmers.with_fingerprints(
        create_local_dataframe(spark, texts, "text string")
    )
    hashed_df = docs.withColumn(
        "w", F.expr("transform(split(text, ' '), x -> xxhash64(x))")
    )
    for anchors, smer_hashes in hashed_df.select("anchors", smers).collect():
        kmers = [
            smer_hashes[i : i + K - S + 1] for i in range(len(smer_hashes) - (K - S))
        ]
        expected = [
            i for i, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])
        ]
        assert [anchor.at for anchor in anchors] == expected
        assert max(b - a for a, b in zip(expected, expected[1:])) <= K - S


def test_alignment_finds_shared_passage_offset_regardless_of_context(spark):
    rng = random.Random(2)
    passage = random_text(rng, 200)
    pairs = [
        (
            f"{random_text(rng, 30)} {passage} {random_text(rng, 170)}",
            f"{random_text(rng, 200)}\n{passage}",
        ),
        (passage, passage),
        (passage, random_text(rng, 200)),
        (None, ""),
        ("", "two words"),
        (
            "天地玄黄宇宙洪荒日月盈昃辰宿列张",
            "寒来暑往天地玄黄宇宙洪荒日月盈昃辰宿列张",
        ),
    ]
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        *(syncmers.closed_syncmers(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    results = pairs_df.select(
        syncmers.jaccard_similarity(a, b), syncmers.best_alignment(a, b), F.size(a)
    ).collect()
    shifted, identical, unrelated, empty, short, cjk = results
    assert shifted[0] == pytest.approx(1 / 3, abs=0.05) and shifted[1] == (
        identical[2],
        170,
    )
    assert identical[:2] == (1, (identical[2], 0))
    assert (unrelated[:2], empty[:2], short[:2]) == ((0, None), (1, None), (0, None))
    assert cjk[1].shift == 4


def test_fingerprints_handle_edge_cases_without_udf_or_shuffle(odd_docs, odd_rows):
    fingerprinted_df = syncmers.with_fingerprints(odd_docs)
    plan = fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    rows = fingerprinted_df.select("text", "fingerprint").collect()
    assert len(rows) == len(odd_rows) and len(set(rows)) == len(
        {row.text for row in rows}
    )
    assert all(bool(row.fingerprint) == bool((row.text or "").strip()) for row in rows)
    longest = max(rows, key=lambda row: len(row.fingerprint))
    assert (
        int(longest.fingerprint.split()[-1].split(":")[0])
        >= len(longest.text.split()) - 2 * K
    )
