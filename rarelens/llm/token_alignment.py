"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is an A token and a
B token whose byte ranges overlap. The document frequency of each linked id pair describes how one
vocabulary maps to the other, as needed for distillation or embedding transfer between models.

Tasks process whole Arrow batches: id lists are flattened with their parent indices, a segmented
cumulative sum gives each token's end offset, a hash join on (document, end) finds the shared
boundaries, and ``Table.group_by`` produces partial counts for Spark to merge. Each text is
tokenised once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.llm import corpus
from rarelens.llm.texts import (
    SLICE_BYTES,
    Bytes,
    binary_array,
    counts_to_offsets,
    slice_batches,
)
from rarelens.llm.word_encoder import Vocabulary, WordEncoder
from rarelens.shared import CloudpickleBroadcast

# Broadcast at most this many of the most frequent id pairs (17 MB). The rest go through a shuffle
# join, which therefore has no hot keys.
BROADCAST_PAIRS = 2**20

_PARTIAL_COUNTS = 2**21

# Bytes of token ids aligned per slice, sized so that the hash tables fit in the CPU cache.
_CACHED_BYTES = 2**17


class Alignment(NamedTuple):
    """The three DataFrames returned by ``align_tokenizers``.

    ``documents`` has the input columns except ``text``, a unique ``row_id``, ``a_ids``, ``b_ids``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, and ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``.

    ``pairs`` has one row per linked ``a_id`` and ``b_id``, with its document frequency
    (``n_documents``) and whether that is the maximum for the ``a_id`` (``is_best``).

    ``support`` has one row per ``row_id``, with the number of links that are a best pair
    (``n_best``) and the sum of ``n_documents`` over all its links (``count_sum``).
    """

    documents: DataFrame
    pairs: DataFrame
    support: DataFrame


def align_tokenizers(docs: DataFrame, a: str | Path, b: str | Path) -> Alignment:
    """Align two tokenizers (byte-level ``.json`` or ``.model`` files) on each full ``text``.

    A space is prepended to each text, and special token strings are treated as plain text. A text
    has no tokens, groups or links if it is null or empty, or if either tokenizer fails to
    round-trip its bytes. Duplicate rows count as separate documents, and all pairs tied for the
    maximum are marked best. Input columns that clash with output names are overwritten. An empty
    input returns three empty DataFrames.
    """
    vocabularies = [Vocabulary(a), Vocabulary(b)]
    encoded_df = _encode(
        docs, CloudpickleBroadcast(docs.sparkSession, WordEncoder(vocabularies))
    ).drop("text")
    tokens_df = corpus.store(
        encoded_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    token_sizes = [vocabulary.sizes for vocabulary in vocabularies]
    counts_df = corpus.store(_count_pairs(tokens_df, token_sizes))
    id_exprs = "int(shiftright(pair, 32)) AS a_id", f"int(pair & {2**32 - 1}) AS b_id"
    return Alignment(
        _with_alignment_groups(tokens_df, token_sizes),
        counts_df.selectExpr(*id_exprs, "n_documents", "is_best"),
        _compute_link_support(tokens_df, counts_df, token_sizes),
    )


def _encode(docs: DataFrame, encoder: CloudpickleBroadcast[WordEncoder]) -> DataFrame:
    """Add ``a_ids`` and ``b_ids``, packed as binary to avoid per-element overhead in the JVM."""

    def encode_partition(batches):
        vocabularies = encoder.value.vocabularies
        for batch in slice_batches(batches, 2 * SLICE_BYTES):
            texts = batch["text"].cast(pa.string())
            prefixed = pc.binary_join_element_wise("", texts, " ").cast(
                pa.large_binary()
            )
            ids_by_vocab, is_valid = encoder.value(prefixed), pc.not_equal(texts, "")
            for vocabulary, ids in zip(vocabularies, ids_by_vocab):
                is_valid = pc.and_(is_valid, pc.equal(vocabulary.decode(ids), prefixed))
            packed = (
                _pack_token_ids(ids, vocabulary.sizes)
                for vocabulary, ids in zip(vocabularies, ids_by_vocab)
            )
            yield [
                pc.if_else(is_valid, ids, pa.scalar(b"", ids.type)) for ids in packed
            ]

    schema = "a_ids binary, b_ids binary"
    return corpus.with_computed_columns(
        docs, encode_partition, schema, text=corpus.text_or_empty()
    )


def _pack_token_ids(ids: pa.ListArray, token_sizes: pa.Array) -> pa.Array:
    downcast = ids.values.to_numpy().astype(np.min_scalar_type(len(token_sizes)))
    return binary_array(
        downcast.view(np.uint8), ids.offsets.to_numpy() * np.int64(downcast.itemsize)
    )


def _unpack_token_ids(packed: pa.Array, token_sizes: pa.Array) -> pa.ListArray:
    raw = Bytes(packed)
    dtype = np.min_scalar_type(len(token_sizes))
    ids = raw.data.view(dtype).astype(np.int32)
    return pa.ListArray.from_arrays(raw.offsets // dtype.itemsize, ids)


class _TokenBatch:
    """One tokenizer's flattened tokens for a batch; ``ends`` packs (document, end byte offset)."""

    def __init__(self, packed: pa.Array, token_sizes: pa.Array) -> None:
        id_lists = _unpack_token_ids(packed, token_sizes)
        self.ids = pc.list_flatten(id_lists).to_numpy().astype(np.int64)
        self.document = pc.list_parent_indices(id_lists).to_numpy()
        byte_offsets = np.append(0, pc.cumulative_sum(token_sizes.take(self.ids)))
        doc_starts = byte_offsets[id_lists.offsets.to_numpy()]
        self.ends = self.document << 32 | byte_offsets[1:] - doc_starts[self.document]

    def table(self, name: str) -> pa.Table:
        return pa.table(
            {"end": self.ends, name: np.arange(len(self.ends), dtype=np.int32)}
        )

    def spell(self, last: np.ndarray) -> pa.Array:
        """Format each group as comma-separated ids, given the index of its last token."""
        id_strings = pa.array(self.ids).cast(pa.string())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(np.append(0, last + 1), id_strings), ","
        )


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], token_sizes: list[pa.Array]
) -> Iterator[tuple[pa.RecordBatch, _TokenBatch, _TokenBatch]]:
    for batch in slice_batches(batches, _CACHED_BYTES, "a_ids"):
        yield batch, *map(_TokenBatch, (batch["a_ids"], batch["b_ids"]), token_sizes)


def _build_alignment_links(a: _TokenBatch, b: _TokenBatch) -> pa.Table:
    """Return the ``document`` and packed id ``pair`` of every link.

    A link ends at the earlier of its tokens' end offsets, so each distinct offset yields one link.
    """
    b_at_a_ends = b.ends.searchsorted(a.ends)
    unmatched_b = np.delete(
        np.arange(len(b.ids)), b_at_a_ends[b.ends[b_at_a_ends] == a.ends]
    )
    a_idx = np.append(np.arange(len(a.ids)), a.ends.searchsorted(b.ends[unmatched_b]))
    b_idx = np.append(b_at_a_ends, unmatched_b)
    return pa.table(
        {"document": a.document[a_idx], "pair": a.ids[a_idx] << 32 | b.ids[b_idx]}
    )


def _with_alignment_groups(tokens: DataFrame, token_sizes: list[pa.Array]) -> DataFrame:
    def compute_groups(batches):
        for batch, a, b in _iter_token_batches(batches, token_sizes):
            shared_ends = a.table("a").join(
                b.table("b"), "end", join_type="inner", use_threads=False
            )
            # Both indices increase monotonically, so sorting them separately preserves the pairing.
            a_last, b_last = (
                np.sort(shared_ends[side].to_numpy(), kind="stable") for side in "ab"
            )
            doc_indices = a.document, b.document, a.document[a_last]
            n_a, n_b, n_groups = (
                np.bincount(idx, minlength=len(batch)) for idx in doc_indices
            )
            groups = pc.binary_join_element_wise(a.spell(a_last), b.spell(b_last), "|")
            by_document = pa.LargeListArray.from_arrays(
                counts_to_offsets(n_groups), groups
            )
            yield [
                n_a,
                n_b,
                n_groups,
                n_a + n_b - n_groups,
                pc.binary_join(by_document, ";"),
            ]

    def unpack_column(name: str, sizes: pa.Array) -> Column:
        return F.arrow_udf(
            lambda packed: _unpack_token_ids(packed, sizes), "array<int>"
        )(name)

    id_cols = {name: F.col(name) for name in ("a_ids", "b_ids")}
    schema = "n_a long, n_b long, n_groups long, n_links long, groups string"
    groups_df = corpus.with_computed_columns(tokens, compute_groups, schema, **id_cols)
    return groups_df.withColumns(
        dict(zip(id_cols, map(unpack_column, id_cols, token_sizes)))
    )


def _count_pairs(tokens: DataFrame, token_sizes: list[pa.Array]) -> DataFrame:
    def merge_partials(partials: list[pa.Table]) -> Iterator[list]:
        if partials:
            by_pair = pa.concat_tables(partials).group_by("pair", use_threads=False)
            totals = by_pair.aggregate([("count_all", "sum")])
            yield [totals[name].combine_chunks() for name in ("pair", "count_all_sum")]

    def count_partition(batches):
        partials = []
        for _, a, b in _iter_token_batches(batches, token_sizes):
            distinct_links = (
                _build_alignment_links(a, b)
                .group_by(["document", "pair"], use_threads=False)
                .aggregate([])
            )
            partials.append(
                distinct_links.group_by("pair", use_threads=False).aggregate(
                    [([], "count_all")]
                )
            )
            if sum(map(len, partials)) > _PARTIAL_COUNTS:
                yield from merge_partials(partials)
                partials = []
        yield from merge_partials(partials)

    partial_df = corpus.map_batches(
        tokens.select("a_ids", "b_ids"), count_partition, "pair long, n long"
    )
    counts_df = partial_df.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    # Each window partition holds one A id, so its size is bounded by B's vocabulary size.
    max_count = F.max("n_documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts_df.withColumn("is_best", F.col("n_documents") == max_count)


def _compute_link_support(
    tokens: DataFrame, counts_df: DataFrame, token_sizes: list[pa.Array]
) -> DataFrame:
    """Compute support with a broadcast lookup for common pairs and a shuffle join for rare ones."""
    bucket = F.floor(4 * F.log2("n_documents"))
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    cumulative = itertools.accumulate(size for _, size in histogram)
    max_rare_bucket = next(
        (row[0] for row, size in zip(histogram, cumulative) if size > BROADCAST_PAIRS),
        -1,
    )
    common_pairs = counts_df.filter(bucket > max_rare_bucket).toArrow().combine_chunks()
    common_broadcast = tokens.sparkSession.sparkContext.broadcast(common_pairs)

    def look_up_pairs(batches):
        lookup = common_broadcast.value.sort_by("pair")
        # Append a sentinel entry for pairs that are missing from the lookup table.
        keys = np.append(lookup["pair"].to_numpy(), np.iinfo(np.int64).max)
        values = [
            np.append(lookup[name].to_numpy(), 0) for name in ("is_best", "n_documents")
        ]
        for batch, a, b in _iter_token_batches(batches, token_sizes):
            doc_idx, pairs = (
                column.to_numpy() for column in _build_alignment_links(a, b).columns
            )
            encoded = pc.dictionary_encode(pairs)
            key_idx = keys.searchsorted(encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            misses = np.flatnonzero(keys[key_idx] != pairs)
            key_idx[misses] = -1
            sums = np.zeros((2, len(batch)), np.int64)
            for total, value in zip(sums, values):
                np.add.at(total, doc_idx, value[key_idx])
            offsets = counts_to_offsets(
                np.bincount(doc_idx[misses], minlength=len(batch))
            )
            rare_pairs = pa.LargeListArray.from_arrays(
                offsets, pairs[misses[np.argsort(doc_idx[misses])]]
            )
            yield [batch["row_id"], *sums, rare_pairs]

    schema = "row_id long, n_best long, count_sum long, rare array<long>"
    partial_df = corpus.map_batches(
        tokens.select("row_id", "a_ids", "b_ids"), look_up_pairs, schema
    )
    if max_rare_bucket < 0:
        return partial_df.drop("rare")
    partial_df = corpus.store(partial_df)
    rare_df = (
        partial_df.select("row_id", F.explode("rare").alias("pair"))
        .join(counts_df.filter(bucket <= max_rare_bucket).hint("merge"), "pair")
        .selectExpr("row_id", "bigint(is_best) AS n_best", "n_documents AS count_sum")
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("n_best", "count_sum"))
    return (
        partial_df.drop("rare").unionByName(rare_df).groupBy("row_id").agg(*agg_exprs)
    )
