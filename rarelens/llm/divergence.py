"""Audit vocabulary divergence between the sources of each language.

A *group* is a (language, source) pair. Each of the language's V retained terms has the smoothed
*rate* ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, where N is the group's total count. Rates
are compared with the chi-square term ``floor((p - q)^2 / q)``, using only integer arithmetic.

Counts are sparse, so most terms take the group's *floor*, the rate for a count of 0. The divergence
of two groups is therefore computed as a baseline that assumes disjoint vocabularies, derived from
their rate histograms, plus a correction for each shared term. The corrections use frequent-pattern
trees: each term is a path of its nonzero counts in source order, and each node is compared with
each ancestor once for all terms that share that prefix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.frames import join_lookup, union_all
from rarelens.llm import corpus
from rarelens.llm.pattern_tree import build_pattern_tree
from rarelens.llm.terms import count_terms
from rarelens.llm.texts import dense_ids

SCALE = 10**9

# Each language's sources are hashed into blocks of about this size. A path spans at most two
# blocks, so even a term that occurs in very many sources is distributed across tasks.
BLOCK_SOURCES = 128

_GROUP = ["lang", "source"]


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return ranked ``item`` and ``value`` rows for each ``lang``, ``source`` and ``part``.

    Part ``pair`` holds the divergence from every other source of the language, summed over terms
    that occur in at least ``min_documents`` of the language's documents. Part ``term`` holds the
    source's ``top_terms`` most overrepresented terms relative to the whole language. ``rank``
    starts at 1 and orders by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as ``""``. Texts are not truncated, duplicate rows
    are counted, and other columns are ignored. A source with no terms still gets pair rows, with
    value 0 if the language has no retained terms. Empty input returns no rows.
    """
    docs = docs.select(
        *(corpus.text_or_empty(name).alias(name) for name in (*_GROUP, "text"))
    )
    counts = corpus.store(_count_retained_terms(docs, min_documents))
    groups, n_after_first_block = corpus.store_and_sum(
        _compute_group_stats(docs, counts), F.col("block") > 0
    )
    rates = join_lookup(counts, groups, _GROUP).withColumn(
        "p", _scaled_rate("n", "total")
    )

    overrepresented = (
        rates.withColumn("q", _scaled_rate("lang_n", "lang_total"))
        .filter("p > q")
        .withColumns(
            {"item": F.col("term"), "value": _chi_square_term(F.col("p"), F.col("q"))}
        )
    )
    components = [
        _compute_disjoint_baseline(rates, groups),
        _compute_shared_term_corrections(
            _build_term_paths(rates, n_after_first_block > 0)
        ),
    ]
    label_aggs = (F.max(name).alias(name) for name in (*_GROUP, "item"))
    pairs = (
        union_all(components)
        .groupBy("group", "other")
        .agg(*label_aggs, F.sum("value").alias("value"))
    )
    terms = _rank_items(overrepresented, "term").filter(F.col("rank") <= top_terms)
    return _rank_items(pairs, "pair").unionByName(terms)


def _scaled_rate(count: str, total: str) -> Column:
    """Compute the smoothed rate in decimals, as a long overflows at about 9 billion occurrences."""
    return F.expr(
        f"1 + CAST({count} + 1 AS DECIMAL(20)) * {SCALE} div nullif({total} + size, 0)"
    )


def _chi_square_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _count_retained_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return nonzero counts of retained terms per group (``n``) and per language (``lang_n``)."""
    # Each window partition has only one row per source that contains the term.
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_n": F.sum("n").over(term_window),
        "n_documents": F.sum("n_documents").over(term_window),
        "leads": F.col("source") == F.min("source").over(term_window),
    }
    counts = count_terms(docs, _GROUP).withColumns(totals)
    return counts.filter(F.col("n_documents") >= min_documents).drop("n_documents")


def _compute_group_stats(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's ID, ``block``, ``total`` and ``floor``, with its language's totals."""
    zero_counts = docs.selectExpr(*_GROUP, "0L AS n", "false AS leads")
    lang_window = Window.partitionBy("lang")
    n_blocks = F.ceil(F.count("*").over(lang_window) / BLOCK_SOURCES)
    return (
        zero_counts.unionByName(counts.select(zero_counts.columns))
        .groupBy(*_GROUP)
        .agg(F.sum("n").alias("total"), F.count_if("leads").alias("led"))
        .select(
            *_GROUP,
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("led").over(lang_window).alias("size"),
            n_blocks.alias("n_blocks"),
            F.pmod(F.xxhash64("source"), n_blocks).alias("block"),
        )
        .withColumns(
            {
                "floor": _scaled_rate("0", "total"),
                "group": F.monotonically_increasing_id(),
            }
        )
    )


def _compute_disjoint_baseline(rates: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the divergence of each same-language group pair, assuming no shared terms.

    A group's rates sum to about ``SCALE``, so its histogram has at most 45,000 distinct rates.
    """
    histograms = (
        rates.groupBy("group", "p")
        .count()
        .groupBy("group")
        .agg(F.collect_list(F.struct("p", "count")).alias("levels"))
    )
    other_groups = groups.selectExpr(
        "lang",
        "explode(sequence(0, n_blocks - 1)) AS block",
        "group AS other",
        "source AS item",
        "floor AS q",
    )

    floor = F.col("floor")
    q = F.col("q")
    zero = F.lit(0).cast("long")

    def sum_over_histogram(divergence_fn: Callable[[Column], Column]) -> Column:
        def accumulate(total: Column, bucket: Column) -> Column:
            return total + bucket["count"] * (
                divergence_fn(bucket["p"]) - divergence_fn(floor)
            )

        return F.coalesce(F.aggregate("levels", zero, accumulate), zero)

    floor_divergence = F.coalesce(F.col("size") * _chi_square_term(floor, q), zero)
    divergence_cols = {
        "forth": floor_divergence
        + sum_over_histogram(lambda p: _chi_square_term(p, q)),
        "back": sum_over_histogram(lambda p: _chi_square_term(q, p)),
    }
    # An explicit partition count prevents coalescing: the input is small, but the join fans out.
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_histograms = groups.join(histograms, "group", "left").repartition(
        n_partitions, "lang", "block"
    )
    pairs = (
        group_histograms.join(other_groups, ["lang", "block"])
        .filter("group != other")
        .withColumns(divergence_cols)
    )
    pairs = corpus.store(
        pairs.select("group", "other", *_GROUP, "item", *divergence_cols)
    )
    reversed_pairs = pairs.selectExpr(
        "other AS group", "group AS other", "back AS value"
    )
    return union_all(
        [pairs.drop("back").withColumnRenamed("forth", "value"), reversed_pairs]
    )


def _build_term_paths(rates: DataFrame, has_multiple_blocks: bool) -> DataFrame:
    """Count the distinct term paths within each block and across each pair of blocks.

    Entries with ``side`` 0 are compared pairwise; sides 1 and 2 only with the opposite side.
    """
    entries = F.sort_array(F.collect_list(F.struct("group", "p", "floor")))
    segments = rates.groupBy("lang", "term", "block").agg(entries.alias("path"))

    def with_side(path_col: str, side: int) -> Column:
        return F.transform(path_col, lambda entry: entry.withField("side", F.lit(side)))

    paths = segments.select(with_side("path", 0).alias("path"))
    if has_multiple_blocks:
        later_segments = segments.withColumnsRenamed(
            {"block": "later_block", "path": "later_path"}
        )
        cross_block = segments.join(later_segments, ["lang", "term"]).filter(
            "block < later_block"
        )
        paths = paths.union(
            cross_block.select(
                F.concat(with_side("path", 1), with_side("later_path", 2))
            )
        )
    return paths.groupBy("path").count()


def _compute_shared_term_corrections(paths: DataFrame) -> DataFrame:
    """Compute shared-term corrections to the baseline divergence of ``group`` from ``other``."""

    def chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def compute_corrections(batches):
        for batch in filter(len, batches):
            entries = pc.list_flatten(batch["path"]).flatten()
            group, p, floor, side = (field.to_numpy() for field in entries)
            items = dense_ids((3 * dense_ids(group) + side) << 32 | p)
            lengths = pc.list_value_length(batch["path"]).to_numpy()
            tree = build_pattern_tree(items, lengths, batch["count"].to_numpy())
            for nodes, ancestors in tree.lineages():
                node_idx = tree.entry[nodes]
                ancestor_idx = tree.entry[ancestors]
                mask = (side[node_idx] == 0) | (side[node_idx] != side[ancestor_idx])
                a = np.append(node_idx[mask], ancestor_idx[mask])
                b = np.append(ancestor_idx[mask], node_idx[mask])
                shared = chi_square(p[a], p[b]) + chi_square(floor[a], floor[b])
                disjoint = chi_square(p[a], floor[b]) + chi_square(floor[a], p[b])
                delta = (shared - disjoint) * np.tile(tree.weight[nodes[mask]], 2)
                corrections = pa.table({"a": group[a], "b": group[b], "value": delta})
                sums = corrections.group_by(["a", "b"], use_threads=False).aggregate(
                    [("value", "sum")]
                )
                yield [sums[name].combine_chunks() for name in ("a", "b", "value_sum")]

    # Sort so that paths in the same batch share long prefixes.
    sorted_paths = paths.sortWithinPartitions(F.col("path")[0]["group"], "path")
    return corpus.map_batches(
        sorted_paths, compute_corrections, "group long, other long, value long"
    )
