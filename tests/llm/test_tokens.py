"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from rarelens.frames import create_local_dataframe
from rarelens.llm import bpe
from rarelens.llm.merge_tree import LOCKSTEP_WIDTH, Merges
from rarelens.llm.token_counts import count_tokens
from rarelens.llm.vocabularies import tokenizer_file
from tests.llm.corpora import make_documents_df

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# The second merge has higher priority than the merge that produces its left token.
MERGES = [(0, 0, 3), (4, 0, 5), (0, 1, 4), (3, 3, 6), (1, 2, 7), (2, 4, 8), (7, 7, 9)]


def merged_by_scanning(word):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGES)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(word, word[1:])) if p in ranks
    ]:
        rank, i = min(candidates)
        word = [*word[:i], MERGES[rank][2], *word[i + 2 :]]
    return word


def make_edge_case_texts():
    """Generate random strings of characters on which normalisers and pre-tokenizers differ."""
    rng = random.Random(7)
    parts = [
        *"aZ'1.\t\n\r\0\x1c\x85\xa0\u2003\u3000éİΣßǅﬁ²漢🙂\u0301\u0338\u200d\ufffd"
    ]
    parts += [" "] * 8 + ["'s", "'LL"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>", "the"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]


@settings(deadline=None, max_examples=100)
@given(st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=1, max_size=8))
def test_merge_tree_merges_leftmost_lowest_rank_pair(words):
    words = [*words, ([*words[0], 0] * LOCKSTEP_WIDTH)[: LOCKSTEP_WIDTH + 3]]
    offsets = np.cumsum([0, *map(len, words)])
    tokens, offsets = Merges(MERGES).apply(np.array(sum(words, [])), offsets)
    actual = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
    assert actual == list(map(merged_by_scanning, words))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_round_trip_matches_reference_tokenizer(
    spark, settings, monkeypatch, odd_rows, name
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(bpe, "MEMO_BYTES", 60_000)
    path = tokenizer_file(name)
    reference = Tokenizer.from_file(str(path))
    rows = [*odd_rows, *enumerate(make_edge_case_texts())]
    result = bpe.decode(bpe.encode(make_documents_df(spark, rows, 2), path), path)
    actual = result.select("text", "token_ids", "decoded").collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name == WORD_BPE or decoded == (text or "")


def test_decode_skips_null_and_out_of_range_ids(spark):
    rows = [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127],)]
    ids_df = create_local_dataframe(spark, rows, "token_ids array<int>").coalesce(1)
    decoded_df = bpe.decode(ids_df, tokenizer_file(BYTE_BPE))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab", "\ufffd"]


def test_encode_rejects_tokenizer_without_whitespace_splitting(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_BPE)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError):
        bpe.encode(make_documents_df(spark, []), tmp_path / "other.json")


def test_counts_match_reference_tokenizers_and_are_cached_once(
    spark, odd_docs, odd_rows, tmp_path
):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECES))
    )
    bpe_tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_BPE)))
    cache_path = str(tmp_path / "cache")
    n_distinct = len({row[1] or "" for row in odd_rows})
    for name, reference in [(PIECES, sp_tokenizer), (BYTE_BPE, bpe_tokenizer)]:
        counts_df = count_tokens(odd_docs, tokenizer_file(name), cache_path).select(
            "text", "n_tokens"
        )
        actual = counts_df.collect()
        assert len(actual) == len(odd_rows)
        assert all(n == len(reference.encode(text or "")) for text, n in actual)
    entry_counts = spark.read.parquet(cache_path).groupBy("tokenizer").count().collect()
    assert [row["count"] for row in entry_counts] == [n_distinct, n_distinct]


def test_only_cache_misses_are_encoded(spark, tmp_path):
    original_cache = str(tmp_path / "first")
    modified_cache = str(tmp_path / "forged")
    count_tokens(
        make_documents_df(spark, [(1, "known")]), tokenizer_file(PIECES), original_cache
    )
    # Cache a wrong count to verify hits are not recomputed; write it twice to mimic concurrent runs.
    entry_df = spark.read.parquet(original_cache).withColumn(
        "n_tokens", F.lit(99).cast("long")
    )
    entry_df.union(entry_df).write.partitionBy("tokenizer").parquet(modified_cache)
    docs = make_documents_df(spark, [(1, " known "), (2, "new"), (3, "new  ")])
    counts_df = count_tokens(
        docs, tokenizer_file(PIECES), modified_cache, normalise=F.trim
    )
    assert sorted(counts_df.select("doc_id", "n_tokens").collect()) == [
        (1, 99),
        (2, 1),
        (3, 1),
    ]
    assert spark.read.parquet(modified_cache).count() == 3
