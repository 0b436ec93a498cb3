"""Exact deduplication against a historical corpus, using a minimal perfect hash of its digests.

Texts are duplicates if they are identical after removing all ASCII whitespace. The *canonical* row
(``winner_*`` columns) has the most code points in its original text, then the smallest ``doc_id``.

The history's distinct digests are sharded, with one index row per shard: a perfect hash whose slots
store the full digest and a locator for its canonical row. A document *matches* if its digest is in
a slot and its bytes equal the canonical row's. The slot is then its group key, and the locator
identifies the row to keep. Only unmatched documents are grouped by digest, in a separate step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.llm import corpus
from rarelens.llm.perfect_hash import PerfectHash, as_uint64_lanes, build_perfect_hash

# Each index shard is about 1.5 MB and is probed with at most roughly PROBES digests per call.
SHARD_SLOTS = 32_000
PROBES = 250_000

_WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_HIT = "digest binary, n_probes long, slot long, winner_id long, winner_size int, winner_key long"
_SHARD = (
    "shard long, level_sizes array<int>, bits binary, digests binary,"
    " winner_ids array<long>, winner_sizes array<int>, winner_keys array<long>"
)

# Columns that identify a row within its group, and their equivalents for a slot's canonical row.
_OWN = ("doc_id", "size", "text_key")
_LOCATOR = ("winner_id", "winner_size", "winner_key")


@dataclass(frozen=True)
class DigestIndex:
    """Sharded digest index. ``shards`` is a regular DataFrame; write it out to reuse it later."""

    history: DataFrame
    shards: DataFrame
    n_shards: int


def build_index(history: DataFrame) -> DigestIndex:
    """Index the distinct texts of ``history``, which may be empty."""
    return _index(history, _compute_digests(history), history.count())


def _index(history: DataFrame, described: DataFrame, n_rows: int) -> DigestIndex:
    n_shards = corpus.shard_count(history.sparkSession, n_rows, SHARD_SLOTS)
    best_per_digest = described.groupBy("digest").agg(
        F.min(_precedence_key(*_OWN)).alias("best")
    )
    canonical_rows = best_per_digest.select(
        _shard_id(n_shards), "digest", *(f"best.{name}" for name in _OWN)
    )

    def build_shard(batches):
        rows = pa.concat_batches(batches)
        digests = as_uint64_lanes(rows["digest"])
        perfect_hash = build_perfect_hash(digests)
        slot_order = np.argsort(perfect_hash.slots(digests))
        locators = [
            pa.ListArray.from_arrays([0, len(rows)], rows[name].take(slot_order))
            for name in _OWN
        ]
        columns = [
            [perfect_hash.level_sizes],
            [perfect_hash.bits],
            [digests[slot_order].tobytes()],
            *locators,
        ]
        yield [rows["shard"][:1], *columns]

    shards = corpus.store(
        corpus.map_groups(canonical_rows, ["shard"], build_shard, _SHARD)
    )
    return DigestIndex(history, shards, n_shards)


def find_duplicates(
    docs: DataFrame, index: DigestIndex, includes_history: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Also returns ``in_history`` and ``text_key``, a hash of the original text. ``group_size`` counts
    equal texts in ``docs``. By default, documents found in the history are dropped in favour of its
    canonical row. With ``includes_history``, a new row with higher precedence replaces that row.

    Null, empty and blank texts are equal. Null IDs sort last. At most one of several identical rows
    is ``kept``. Groups are only aggregated, so even a group containing most of the rows is safe.
    """
    return _resolve_duplicates(
        docs, *_store_digests_with_row_ids(docs), index, includes_history
    )


def find_duplicates_within_corpus(docs: DataFrame) -> DataFrame:
    """Like ``find_duplicates``, but use the older half of the corpus as the history."""
    digests, n_rows = _store_digests_with_row_ids(docs)
    median_id = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_older = F.col("doc_id") <= F.lit(median_id)
    index = _index(docs.filter(is_older), digests.filter(is_older), n_rows // 2)
    return _resolve_duplicates(docs, digests, n_rows, index, includes_history=True)


def drop_exact_duplicates(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``copies``, their ``find_duplicates`` result.

    Rows that cannot match a dropped row bypass the shuffle.
    """
    keep_flags = corpus.store(copies.select("doc_id", "text_key", "kept"))
    candidates, passthrough = corpus.split_by_key_bitmap(
        docs, _text_key(), keep_flags.filter("NOT kept").select("text_key")
    )
    canonical_keys = keep_flags.filter("kept").select(
        F.struct("doc_id", "text_key").alias("key")
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key")
    )
    return passthrough.union(
        corpus.semi_join_and_deduplicate(candidates, join_key, canonical_keys)
    )


def _resolve_duplicates(
    docs: DataFrame,
    described: DataFrame,
    n_rows: int,
    index: DigestIndex,
    includes_history: bool,
) -> DataFrame:
    hits = corpus.store(_look_up(described, index, n_rows))
    # Skip the byte comparison for canonical rows that match only themselves.
    hits_to_verify = hits.filter(F.col("n_probes") > int(includes_history))
    collisions, n_collisions = _find_digest_collisions(
        docs, described, hits_to_verify, index.history
    )
    rows = described.join(hits, "digest", "left")
    if n_collisions:
        rows = rows.join(
            collisions.withColumn("differs", F.lit(True)), collisions.columns, "left"
        )
        rows = rows.withColumn("slot", F.when(F.isnull("differs"), F.col("slot")))
    rows = corpus.store(rows)

    row_precedence = _precedence_key(*_OWN)
    indexed_precedence = _precedence_key(*_LOCATOR)
    best = F.col("best")
    is_eligible = (row_precedence <= indexed_precedence) & includes_history
    matched = _with_canonical_row(rows.filter("slot IS NOT NULL"), "slot", is_eligible)
    replacement_id = F.when(
        best["precedence"] < indexed_precedence, best["precedence"]["doc_id"]
    )
    matched = matched.withColumn(
        "keep_id", replacement_id.otherwise(F.col("winner_id"))
    )
    unmatched = _with_canonical_row(rows.filter("slot IS NULL"), "digest", F.lit(True))
    return matched.unionByName(
        unmatched.withColumn("keep_id", best["precedence"]["doc_id"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        best["row"].eqNullSafe(F.col("row")).alias("kept"),
        "digest",
        F.isnotnull("slot").alias("in_history"),
        "text_key",
    )


def _with_canonical_row(rows: DataFrame, group: str, is_eligible: Column) -> DataFrame:
    """Add ``group_size`` and ``best``, the precedence and row ID of the top eligible row."""
    candidate = F.when(
        is_eligible, F.struct(_precedence_key(*_OWN).alias("precedence"), "row")
    )
    size = F.count("*").alias("group_size")
    groups = rows.groupBy(group).agg(size, F.min(candidate).alias("best"))
    joined = rows.join(corpus.store(groups.filter("group_size > 1")), group, "left")
    return joined.withColumn("best", F.coalesce("best", candidate)).fillna(
        1, "group_size"
    )


def _find_digest_collisions(
    docs: DataFrame, described: DataFrame, hits: DataFrame, history: DataFrame
) -> tuple[DataFrame, int]:
    """Return the texts that match a canonical row's digest but not its bytes, and their count."""

    def load_contents(df: DataFrame, text_keys: DataFrame) -> DataFrame:
        filtered, _ = corpus.split_by_key_bitmap(df, _text_key(), text_keys)
        return _compute_digests(filtered).select("digest", "text_key", "content")

    candidates = load_contents(
        docs, described.join(hits, "digest", "semi").select("text_key")
    )
    canonical_texts = load_contents(history, hits.select("winner_key")).toDF(
        "digest", "winner_key", "original"
    )
    originals = hits.join(canonical_texts.distinct(), ["digest", "winner_key"], "left")
    joined = candidates.join(corpus.store(originals), "digest")
    collisions = joined.filter("NOT content <=> original").select("digest", "text_key")
    return corpus.store_and_sum(collisions.distinct(), F.lit(1))


def _text_key() -> Column:
    return F.xxhash64(corpus.text_or_empty())


def _compute_digests(docs: DataFrame) -> DataFrame:
    content = text = corpus.text_or_empty()
    for character in _WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).alias("size"),
        _text_key().alias("text_key"),
        content.alias("content"),
    ).withColumn("digest", corpus.sha256(F.col("content")))


def _store_digests_with_row_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    digests = (
        _compute_digests(docs)
        .drop("content")
        .withColumn("row", F.monotonically_increasing_id())
    )
    return corpus.store_and_sum(digests, F.lit(1))


def _precedence_key(doc_id: str, size: str, text_key: str) -> Column:
    """Build a sort key that orders the canonical row first."""
    negated_size = (-F.col(size)).alias("shortness")
    id_is_null = F.isnull(doc_id).alias("nameless")
    fields = (
        F.col(name).alias(field) for name, field in zip((doc_id, size, text_key), _OWN)
    )
    return F.struct(negated_size, id_is_null, *fields)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def _look_up(described: DataFrame, index: DigestIndex, n_docs: int) -> DataFrame:
    """Return each distinct digest found in the index, with its row count, slot and locator."""
    n_replicas = max(1, math.ceil(n_docs / (index.n_shards * PROBES)))
    digest_counts = described.groupBy("digest").agg(F.count("*").alias("n_probes"))
    replica = F.pmod(F.hash("digest"), F.lit(n_replicas)).alias("replica")
    probes = digest_counts.select("*", _shard_id(index.n_shards), replica)
    shards = index.shards.selectExpr(
        "*", f"explode(sequence(0, {n_replicas - 1})) AS replica"
    )

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        hit_idx = slots = np.zeros(0, np.int64)
        if len(queries) and len(shard):
            digests = as_uint64_lanes(queries["digest"].combine_chunks())
            perfect_hash = PerfectHash(
                shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
            )
            slots = perfect_hash.slots(digests)
            stored_digests = as_uint64_lanes(shard["digests"].combine_chunks())
            hit_idx = np.flatnonzero(
                (slots >= 0) & (stored_digests[slots] == digests).all(axis=1)
            )
        hits = queries.select(["digest", "n_probes"]).take(hit_idx)
        global_slots = queries["shard"].to_numpy()[hit_idx] << 32 | slots[hit_idx]
        hits = hits.append_column("slot", pa.array(global_slots))
        for name in _LOCATOR:
            locators = shard[f"{name}s"].combine_chunks().flatten()
            hits = hits.append_column(name, locators.take(slots[hit_idx]))
        return hits

    cogrouped = probes.groupBy("shard", "replica").cogroup(
        shards.groupBy("shard", "replica")
    )
    return cogrouped.applyInArrow(probe_shard, _HIT)
