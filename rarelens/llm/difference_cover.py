"""Corpus-wide suffix array construction on Spark with the difference-cover (DC3) algorithm.

Triples at two of every three positions are sorted and ranked, the ranks are refined recursively,
and the remaining suffixes are merged in (Kärkkäinen, Sanders and Burkhardt, 2006). Each suffix is
a row and each sort range-partitions distinct keys, so long texts and frequent substrings do not
cause skew. This shuffles a few dozen rows per input byte, so it is best suited to small corpora.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.frames import union_all
from rarelens.llm import corpus
from rarelens.operators.ordering import with_row_numbers, with_running_totals

_TEXT_KEYS = ["doc_id", "text_key"]
_POSITION_KEYS = [*_TEXT_KEYS, "pos"]


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Find the ``length``-byte windows that also occur in a document with a smaller id.

    Returns the ``doc_id``, ``text_key`` and ``pos`` of each window.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_key", "text"
    )
    texts = texts.filter("doc_id IS NOT NULL AND text != ''").distinct()
    suffixes = corpus.store(
        texts.selectExpr(*_TEXT_KEYS, "binary(text) AS bytes")
        .selectExpr("*", "explode(sequence(0, length(bytes) - 1)) AS pos")
        .selectExpr(*_POSITION_KEYS, f"substring(bytes, pos + 1, {length}) AS prefix")
    )
    symbol_expr = "bigint(conv(hex(substring(prefix, 1, 1)), 16, 10)) + 1 AS symbol"
    ranks = suffix_ranks(suffixes.selectExpr(*_POSITION_KEYS, symbol_expr), length)
    full_windows = suffixes.filter(F.length("prefix") == length).join(
        ranks, _POSITION_KEYS
    )

    suffix_array = with_row_numbers(
        corpus.store(full_windows), ["rank", *_POSITION_KEYS]
    )
    lagged = suffix_array.selectExpr(
        "row_number + 1 AS row_number", "prefix AS previous"
    )
    compared = suffix_array.join(lagged, "row_number", "left").selectExpr(
        *_POSITION_KEYS, "row_number", "int(NOT prefix <=> previous) AS changes"
    )
    runs = corpus.store(
        with_running_totals(corpus.store(compared), ["row_number"], ["changes"])
    )
    min_ids = runs.groupBy("running_changes").agg(F.min("doc_id").alias("earliest"))
    return (
        runs.join(min_ids, "running_changes")
        .filter("earliest < doc_id")
        .select(_POSITION_KEYS)
    )


def suffix_ranks(symbols: DataFrame, depth: int, stride: int = 1) -> DataFrame:
    """Return the lexicographic ``rank`` of the suffix at each position with a positive ``symbol``.

    A suffix consists of every ``stride``-th position from its start. Suffixes that match over the
    first ``depth`` positions may be ranked in any order, which lets the recursion stop early.
    """
    residue = F.expr(f"pos div {stride} % 3")
    is_sample = F.col("residue") != 0
    triple_cols = ["symbol0", "symbol1", "symbol2"]
    triples = corpus.store(
        _with_lead_values(symbols, "symbol", stride).withColumn("residue", residue)
    )
    ranked = _count_smaller(triples.filter(is_sample), triple_cols, smaller=F.lit(True))
    ranks = corpus.store(
        ranked.select(*_POSITION_KEYS, (F.col("smaller") + 1).alias("rank"))
    )
    if 3 * stride < depth:
        ranks = suffix_ranks(
            ranks.withColumnRenamed("rank", "symbol"), depth, 3 * stride
        )

    # Advancing a sample and a non-sample suffix by one or two steps puts both at sample positions.
    rows = corpus.store(
        triples.join(
            _with_lead_values(ranks, "rank", stride), _POSITION_KEYS, "left"
        ).fillna(0)
    )
    counts = [ranks]
    for steps in (1, 2):
        subset = rows.filter(F.col("residue").isin(0, steps))
        key = [*triple_cols[:steps], f"rank{steps}"]
        merged = _count_smaller(subset, key, of_sample=is_sample, of_rest=~is_sample)
        non_sample_rank = F.col("of_rest") + 1 if steps == 1 else 0
        offset = F.when(is_sample, F.col("of_rest")).otherwise(
            F.col("of_sample") + non_sample_rank
        )
        counts.append(merged.select(*_POSITION_KEYS, offset.alias("rank")))
    return corpus.store(
        union_all(counts).groupBy(_POSITION_KEYS).agg(F.sum("rank").alias("rank"))
    )


def _with_lead_values(df: DataFrame, name: str, stride: int) -> DataFrame:
    """Return each position's value and the next two as ``<name>0`` to ``<name>2``, zero-padded."""
    shifted = df.selectExpr("*", "explode(array(0, 1, 2)) AS step")
    shifted = shifted.withColumn("pos", F.col("pos") - F.col("step") * stride).filter(
        "pos >= 0"
    )
    lead_exprs = (
        F.expr(f"max(if(step = {i}, {name}, 0)) AS {name}{i}") for i in range(3)
    )
    return shifted.groupBy(_POSITION_KEYS).agg(*lead_exprs)


def _count_smaller(df: DataFrame, key: Sequence[str], **filters: Column) -> DataFrame:
    """Add one column per filter, counting the matching rows with a strictly smaller ``key``."""
    counts = df.groupBy(key).agg(
        *(F.count_if(cond).alias(name) for name, cond in filters.items())
    )
    totals = with_running_totals(counts, key, list(filters))
    smaller = totals.selectExpr(
        *key, *(f"running_{name} - {name} AS {name}" for name in filters)
    )
    return df.join(smaller, key)
