"""Group near-duplicate documents into classes using Order MinHash buckets and banded alignment.

Distinct texts with a matching sketch share a bucket. Classes are the connected components of all
similar pairs within buckets, computed without enumerating those pairs:

1. Each text is aligned with its bucket's leader, the most central member. This links a group of
   near duplicates of any size in linear time.
2. An oversized bucket has many texts outside its main class, typically because they all quote the
   same passage. Its texts are rebucketed by their rarest shingles, which loses no similar pairs.
3. Buckets that still contain several classes are split into tiles of bounded size. Within a tile,
   exact bounds on length and shingle overlap prune most pairs, the rest are aligned, and only links
   between different classes are emitted. A bucket's large main class is never compared with itself.

No bucket is capped or skipped. Cost is superlinear in corpus size only when very many texts consist
almost entirely of common passages without being near duplicates.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.frames import deduplicate_by_key
from rarelens.llm import corpus
from rarelens.llm.alignment import within_edit_distance
from rarelens.llm.components import connected_components
from rarelens.llm.order_minhash import OrderMinHash, label_occurrences, word_hashes
from rarelens.llm.texts import (
    Bytes,
    binary_array,
    dense_ids,
    counts_to_offsets,
    slice_batches,
)

# Target number of words per block of texts. A tile compares two blocks.
BLOCK_WORDS = 500_000

# Per-row overhead, measured in words.
_ROW_WORDS = 20


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` of the document's class, and ``class_size``.

    Texts are split on ASCII whitespace and compared in full, case-insensitively. Null, empty and
    blank texts form one class. Duplicate rows all count towards the size. ``class_id`` is null only
    if every id in the class is null.
    """
    classes = _assign_classes(docs, method).select("digest", "class_id", "class_size")
    return corpus.join_metadata(docs, classes, digest=_text_digest())


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row of each class, the one with the smallest ``doc_id`` (nulls last)."""
    canonical = _assign_classes(docs, method).filter("is_first")
    keep_keys = canonical.select(
        F.struct(F.col("class_id").alias("doc_id"), "digest").alias("key")
    )
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("digest")
    )
    return corpus.semi_join_and_deduplicate(docs, key, keep_keys)


def _text_digest() -> Column:
    return corpus.sha256(corpus.text_or_empty())


def _assign_classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``is_first`` for each distinct text."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_digest().alias("digest"),
        corpus.text_or_empty().alias("text"),
    )
    texts = _sketch_distinct_texts(rows, method)
    entries = texts.select("node", "length", F.explode("sketch").alias("bucket"))
    members = _filter_by_length(_find_shared_buckets(entries), method)
    words = _get_packed_word_hashes(
        texts.join(members.select("node"), "node", "semi"), rows
    )
    roots = connected_components(_links_to_leaders(members, words, method))
    cross_class_links = _find_cross_class_links(
        _with_roots(members, roots), words, method
    )
    merged_roots = connected_components(cross_class_links).toDF("root", "merged_root")

    labelled = _with_roots(texts.select("node", "digest", "doc_id", "copies"), roots)
    labelled = labelled.join(merged_roots, "root", "left")
    labelled = corpus.store(
        labelled.withColumn("root", F.coalesce("merged_root", "root"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    class_stats = labelled.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
    )
    return labelled.join(corpus.store(class_stats), "root").select(
        "digest",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("digest") == F.col("first.digest")).alias("is_first"),
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _sketch_distinct_texts(rows: DataFrame, method: OrderMinHash) -> DataFrame:
    """Sketch each text, deduplicate without shuffling the text, and assign ``node`` ids."""

    def sketch_batches(batches):
        for batch in slice_batches(batches, 2**18):
            shingles, sizes = method.shingles(*word_hashes(batch["text"]))
            hashes = method.sketch(shingles, sizes).ravel()
            sketches = pa.FixedSizeListArray.from_arrays(hashes, method.sketches)
            yield [batch["doc_id"], batch["digest"], sizes, sketches]

    schema = "doc_id long, digest binary, length long, sketch array<long>"
    distinct_texts = (
        corpus.map_batches(rows, sketch_batches, schema)
        .groupBy("digest", "length", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    return corpus.store(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the members of multi-text buckets, deduplicating buckets with identical members."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("roll"),
    )
    deduped = (
        buckets.filter("n_members > 1")
        .groupBy("n_members", "first", "roll")
        .agg(F.min("bucket").alias("bucket"))
    )
    return corpus.store(
        entries.join(corpus.store(deduped.drop("first", "roll")), "bucket")
    )


def _filter_by_length(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Drop members whose length rules out a match with any other member of their bucket.

    Lengths are aggregated into narrow bands so that no task has to sort a whole bucket.
    """
    banded = members.withColumn("band", F.floor(8 * F.log1p("length")))
    bands = banded.groupBy("bucket", "band").agg(
        F.count("*").alias("n"),
        F.min("length").alias("least"),
        F.max("length").alias("most"),
    )
    min_length = F.col("least")
    max_length = F.col("most")
    window = Window.partitionBy("bucket").orderBy("band")
    prev_max = F.lag(max_length).over(window)
    next_min = F.lead(min_length).over(window)
    has_candidate = (
        (F.col("n") > 1)
        | (min_length - prev_max <= method.allowed_edits(min_length))
        | (next_min - max_length <= method.allowed_edits(next_min))
    )
    viable = (
        bands.withColumn("viable", has_candidate)
        .filter("viable")
        .select("bucket", "band")
    )
    return corpus.store(banded.join(viable, ["bucket", "band"]).drop("band"))


def _get_packed_word_hashes(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``node`` and ``words`` (packed word hashes) for the given distinct texts."""

    def pack_batches(batches):
        for batch in slice_batches(batches):
            words, offsets = word_hashes(batch["text"])
            yield [
                batch["node"],
                binary_array(words.astype(np.uint32).view(np.uint8), 4 * offsets),
            ]

    joined = deduplicate_by_key(rows.select("digest", "text"), "digest").join(
        texts, "digest"
    )
    packed = corpus.map_batches(
        joined.select("node", "text"), pack_batches, "node long, words binary"
    )
    return corpus.store(packed)


def _unpack_shingles(
    packed: pa.Array, method: OrderMinHash
) -> tuple[np.ndarray, np.ndarray]:
    raw = Bytes(packed)
    return method.shingles(raw.data.view(np.uint32), raw.offsets // 4)


class _ShingledTexts:
    """Shingles of packed texts, with cheap filters to prune dissimilar pairs before alignment."""

    def __init__(self, packed: pa.Array, method: OrderMinHash):
        self._shingles, self.sizes = _unpack_shingles(packed, method)
        self._bounds = counts_to_offsets(self.sizes)
        self._method = method
        self._tokens = dense_ids(label_occurrences(self._shingles, self.sizes))
        self._marks = np.zeros(len(self._tokens), bool)

    def could_match(self) -> np.ndarray:
        """Return a mask of texts with few enough unshared shingles to match another text."""
        unique = np.bincount(self._tokens)[self._tokens] == 1
        return np.diff(
            counts_to_offsets(unique)[self._bounds]
        ) <= self._method.allowed_edits(self.sizes)

    def plausible(self, i: int, start: int, end: int) -> np.ndarray:
        """Return the indices of texts in ``start:end`` that share enough shingles with text ``i``.

        Each shingle found only in the longer text costs an edit, so there are no false negatives.
        """
        query_tokens = self._tokens[self._bounds[i] : self._bounds[i + 1]]
        offsets = self._bounds[start : end + 1]
        self._marks[query_tokens] = True
        hits = np.flatnonzero(self._marks.take(self._tokens[offsets[0] : offsets[-1]]))
        self._marks[query_tokens] = False
        hit_offsets = hits.searchsorted(offsets - offsets[0])
        max_lengths = np.maximum(self.sizes[start:end], self.sizes[i])
        n_missing = max_lengths - (hit_offsets[1:] - hit_offsets[:-1])
        return start + np.flatnonzero(
            n_missing <= self._method.allowed_edits(max_lengths)
        )

    def similar(self, i: int, j: int) -> bool:
        a, b = (self._shingles[self._bounds[k] : self._bounds[k + 1]] for k in (i, j))
        return within_edit_distance(
            a, b, int(self._method.allowed_edits(max(len(a), len(b))))
        )


def _select_bucket_leaders(members: DataFrame) -> DataFrame:
    """Select each bucket's likely original: the member with the most sketch collisions overall."""
    bucket = F.explode("buckets").alias("bucket")
    texts = members.groupBy("node", "length").agg(
        F.sum("n_members").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    candidates = texts.select(
        bucket, F.struct("company", "node", "length").alias("bid")
    )
    leaders = candidates.groupBy("bucket").agg(F.max("bid").alias("bid"))
    return corpus.store(
        leaders.selectExpr("bucket", "bid.node leader", "bid.length leader_length")
    )


def _links_to_leaders(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    def verify_pairs(batches):
        for batch in batches:
            n = len(batch)
            texts = _ShingledTexts(
                pa.concat_arrays([batch["words"], batch["other_words"]]), method
            )
            is_similar = [
                texts.plausible(i, n + i, n + i + 1).size > 0
                and texts.similar(i, n + i)
                for i in range(n)
            ]
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            ).columns

    length_diff = F.abs(F.col("length") - F.col("leader_length"))
    has_similar_length = length_diff <= method.allowed_edits(
        F.greatest("length", "leader_length")
    )
    with_leaders = members.join(_select_bucket_leaders(members), "bucket")
    followers = with_leaders.filter(
        has_similar_length & (F.col("node") != F.col("leader"))
    )
    pairs = followers.select(F.col("node").alias("follower"), "leader").distinct()
    pairs_with_words = (
        pairs.join(words.alias("theirs"), F.col("leader") == F.col("theirs.node"))
        .join(words.alias("ours"), F.col("follower") == F.col("ours.node"))
        .selectExpr("ours.*", "leader AS other", "theirs.words AS other_words")
    )
    return corpus.map_batches(pairs_with_words, verify_pairs, "node long, other long")


def _find_cross_class_links(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find links between class roots within a bucket that the leader comparison missed."""
    members = corpus.store(members.filter("n_members > 2").drop("n_members"))
    is_oversized = F.col("open_blocks") > 1
    layout, n_oversized = corpus.store_and_sum(
        _plan_bucket_blocks(members), is_oversized
    )
    if n_oversized:
        to_rebucket = members.join(layout.filter(is_oversized), "bucket", "semi")
        rebucketed = _bucket_by_first_text(
            _select_rarest_shingles(to_rebucket, words, method)
        )
        members = members.unionByName(rebucketed)
        layout = corpus.store(
            layout.filter(~is_oversized).union(_plan_bucket_blocks(rebucketed))
        )
    return _links_in_tiles(members.join(layout, "bucket"), words, method)


def _select_rarest_shingles(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return a row for each shared shingle among a text's ``allowed_edits + 1`` rarest.

    Two similar texts must have at least one of these in common (prefix filtering; Chaudhuri, Ganti
    and Kaushik, 2006). A text with enough unshared shingles produces no rows.
    """

    def explode_shingles(batches):
        for batch in batches:
            shingles, sizes = _unpack_shingles(batch["words"], method)
            labelled = label_occurrences(shingles, sizes).view(np.int64)
            yield [np.repeat(batch["node"].to_numpy(), sizes), labelled]

    texts = members.select("node", "length", "root").distinct()
    packed = words.join(texts, "node", "semi")
    shingles = corpus.store(
        corpus.map_batches(packed, explode_shingles, "node long, shingle long")
    )
    shared = corpus.store(shingles.groupBy("shingle").count().filter("count > 1"))
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = shingles.join(shared, "shingle").withColumn("rank", rank)
    is_rare = F.col("length") - F.col("rank") <= method.allowed_edits(F.col("length"))
    return corpus.store(
        ranked.join(texts, "node").filter(is_rare).drop("count", "rank")
    )


def _bucket_by_first_text(rare: DataFrame) -> DataFrame:
    """Bucket shingles by their smallest ``node`` id, so that related texts need few buckets."""
    buckets = rare.groupBy("shingle").agg(F.xxhash64(F.min("node")).alias("bucket"))
    return corpus.store(
        rare.join(corpus.store(buckets), "shingle").drop("shingle").distinct()
    )


def _plan_bucket_blocks(members: DataFrame) -> DataFrame:
    """Return the largest (``main``) class and the block counts for each multi-class bucket."""
    load = F.sum(F.col("length") + _ROW_WORDS).alias("load")
    by_bucket = members.groupBy("bucket", "root").agg(load).groupBy("bucket")
    multi_class_buckets = by_bucket.agg(
        F.sum("load").alias("load"),
        F.max("load").alias("main_load"),
        F.max_by("root", "load").alias("main"),
    ).filter("load > main_load")
    # A main class larger than a block gets dedicated blocks, numbered after the open (shared) ones.
    dedicated_load = F.when(
        F.col("main_load") > BLOCK_WORDS, F.col("main_load")
    ).otherwise(0)
    return multi_class_buckets.select(
        "bucket",
        "main",
        F.ceil((F.col("load") - dedicated_load) / BLOCK_WORDS).alias("open_blocks"),
        F.ceil(dedicated_load / BLOCK_WORDS).alias("main_blocks"),
    )


def _links_in_tiles(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find links by comparing each open block with itself and every other block in its bucket."""
    n_open = F.col("open_blocks")
    n_main = F.col("main_blocks")
    node_hash = F.xxhash64("node")
    in_main = (n_main > 0) & (F.col("root") == F.col("main"))
    block = F.when(in_main, n_open + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_open)
    )
    last_partner = F.when(in_main, n_open).otherwise(n_open + n_main) - 1
    assignment = F.struct(
        "bucket", block.alias("block"), last_partner.alias("last_partner")
    )
    # A text has at most one assignment per sketch or rare shingle; its words are joined only once.
    assignments = members.groupBy("node", "root").agg(
        F.collect_list(assignment).alias("places")
    )
    tiles = (
        assignments.join(words, "node")
        .select(
            "root", "words", F.col("places.bucket").alias("buckets"), F.inline("places")
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), "last_partner")))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def find_links(batches):
        links = list(_find_tile_links(pa.concat_batches(batches), method))
        if links:
            yield list(np.array(links).T)

    return corpus.map_groups(
        tiles, ["bucket", "low", "high"], find_links, "node long, other long"
    )


def _find_tile_links(
    tile: pa.RecordBatch, method: OrderMinHash
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of similar pairs across a tile's blocks, or within its only block."""
    # Filter out texts that only share a passage before doing any pairwise comparisons.
    tile = tile.filter(_ShingledTexts(tile["words"], method).could_match())
    if len(tile["root"].unique()) < 2:
        return
    tile = tile.take(np.argsort(np.diff(Bytes(tile["words"]).offsets)))
    texts = _ShingledTexts(tile["words"], method)
    root = tile["root"].to_numpy().copy()
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    bucket = tile["bucket"][0].as_py()

    @functools.cache
    def lower_buckets(i: int) -> set[int]:
        return {other for other in tile["buckets"][i].as_py() if other < bucket}

    first_candidate = np.searchsorted(
        texts.sizes, texts.sizes - method.allowed_edits(texts.sizes)
    )
    for i in np.flatnonzero(first_candidate < np.arange(len(tile))):
        candidates = texts.plausible(i, first_candidate[i], i)
        if not len(candidates):
            continue
        for j in candidates[
            (block[candidates] == partner[i]) & (root[candidates] != root[i])
        ]:
            # A pair that shares several buckets is aligned only in the one with the lowest id.
            should_align = root[j] != root[i] and lower_buckets(i).isdisjoint(
                lower_buckets(j)
            )
            if should_align and texts.similar(i, j):
                yield root[i], root[j]
                root[root == root[j]] = root[i]
