import hashlib
import itertools
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rarelens.llm import queries, token_alignment, word_encoder
from rarelens.llm.vocabularies import tokenizer_file
from tests.llm.corpora import make_documents_df, sorted_rows, write_documents

# The SentencePiece tokenizer treats U+2581 as a space, so the first row does not round-trip.
EXTRA_ROWS = [
    (900, "a▁b"),
    (901, "<s> <unk> <0x41> Ġ"),
    (902, "  two  spaces \xad\xa0"),
]


@pytest.fixture(scope="module")
def files():
    return [str(tokenizer_file(name)) for name in queries.ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def plain(files, odd_rows):
    """Compute reference alignments by mapping each byte to its token in both tokenizers.

    Return (doc_id, a_ids, b_ids, groups, links) per row and (count, is_best) per token pair.
    """
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = sentencepiece.SentencePieceProcessor(files[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    alignments = []
    for doc_id, text, *_ in odd_rows + EXTRA_ROWS:
        b = tokenizer_b.encode(text or "")
        pieces = [piece_to_bytes(tokenizer_b.id_to_piece(i)) for i in b]
        if not text or b"".join(pieces) != f" {text}".encode():
            alignments.append((doc_id, [], [], [], []))
            continue
        a = tokenizer_a.encode(" " + text, add_special_tokens=False)
        byte_to_token = (
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in (a.tokens, pieces)
        )
        links, groups, a = sorted(set(zip(*byte_to_token, strict=True))), [], a.ids
        for (prev_i, prev_j), (i, j) in itertools.pairwise([(-1, -1), *links]):
            if i != prev_i and j != prev_j:
                groups.append(([], []))
            groups[-1][0].extend([str(a[i])] * (i != prev_i))
            groups[-1][1].extend([str(b[j])] * (j != prev_j))
        serialized_groups = ["|".join(map(",".join, group)) for group in groups]
        alignments.append(
            (doc_id, a, b, serialized_groups, [(a[i], b[j]) for i, j in links])
        )
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return alignments, {
        pair: (n, n == max_counts[pair[0]]) for pair, n in counts.items()
    }


@pytest.mark.parametrize("broadcast", [0, 150, 10**6])
def test_alignment_report_matches_brute_force(
    spark, monkeypatch, tmp_path, odd_rows, plain, broadcast
):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(token_alignment, "_PARTIAL_COUNTS", broadcast)
    alignments, pair_stats = plain
    expected = []
    for doc_id, *id_lists, groups, links in alignments:
        count_sum, n_best = (sum(pair_stats[pair][i] for pair in links) for i in (0, 1))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append(
            (doc_id, *map(len, (*id_lists, groups, links)), n_best, count_sum, digest)
        )
    actual = queries.tokenizer_alignment(
        spark, write_documents(odd_rows + EXTRA_ROWS, tmp_path)
    )
    assert sorted_rows(actual.collect()) == sorted_rows(expected)
    assert (900, 0, 0, 0, 0, 0, 0, "") in expected


def test_alignment_matches_brute_force_with_small_arrow_batches(
    spark, settings, files, odd_rows, plain
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    alignments, pair_stats = plain
    result = token_alignment.align_tokenizers(
        make_documents_df(spark, odd_rows + EXTRA_ROWS), *files
    )
    documents = result.documents.select(
        "doc_id", "a_ids", "b_ids", "groups", "pair"
    ).collect()
    expected = [
        (doc_id, a, b, ";".join(groups), "extra")
        for doc_id, a, b, groups, _ in alignments
    ]
    assert sorted_rows(documents) == sorted_rows(expected)
    assert {row[:2]: row[2:] for row in result.pairs.collect()} == pair_stats


def test_null_and_empty_texts_give_empty_alignments(spark, files):
    result = token_alignment.align_tokenizers(
        make_documents_df(spark, [(1, None), (2, "")]), *files[::-1]
    )
    assert result.documents.select("n_links", "groups").collect() == [(0, "")] * 2
    assert result.support.select("n_best", "count_sum").collect() == [(0, 0)] * 2
    assert result.pairs.isEmpty()


def test_per_word_encoding_matches_full_text_encoding(files, monkeypatch):
    monkeypatch.setattr(word_encoder, "MEMO_BYTES", 20_000)
    pieces = [*"  \n\x1c\x85\xa0\u1680\u2003\u3000aé漢1.▁", "'s", "the"]
    texts = [" " + "".join(parts) for parts in itertools.product(pieces, repeat=4)][::3]
    vocabularies = [word_encoder.Vocabulary(file) for file in files]
    assert all(vocabulary.by_word for vocabulary in vocabularies)
    encoder = word_encoder.WordEncoder(vocabularies)
    encoded_batches = [
        encoder(pa.array(texts[i : i + 500])) for i in range(0, len(texts), 500)
    ]
    for vocabulary, batches in zip(vocabularies, zip(*encoded_batches)):
        assert pa.concat_arrays(batches).to_pylist() == vocabulary.encoder()(texts)
