"""Document fingerprints made of closed syncmers (Edgar, 2021), in SQL functions only.

A k-mer of words is a closed syncmer if the smallest of its inner s-mers is its first or its last.
That depends on the k-mer alone, so a shared passage has the same anchors in any context, and every
shared passage of ``2k - s - 1`` words has at least one. Anchors keep their positions, which tell
where in two documents the shared text lies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.llm.corpus import text_or_empty

KMER_WORDS = 6
SMER_WORDS = 2

# Thai, Lao, Khmer, Han and kana are written without spaces; each of their characters is a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1780}-\x{17FF}\x{3000}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def with_fingerprints(
    docs: DataFrame, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> DataFrame:
    """Add each document's ``anchors`` and their text form, ``fingerprint``.

    Equal texts get equal fingerprints. A null or blank text has no anchors and the fingerprint
    ``""``. Rows are independent, so ids and repeated rows do not matter, and nothing is shuffled.
    """
    anchored = docs.withColumn("anchors", closed_syncmers(text_or_empty(), k, s))
    return anchored.withColumn("fingerprint", format_anchors(F.col("anchors")))


def closed_syncmers(text: Column, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """The anchors of a whole text in text order, as ``array<struct<hash: long, at: int>>``.

    ``at`` counts words from 0. A text too short to have a syncmer is one anchor as a whole.
    """
    if not 0 < s < k:
        raise ValueError("syncmers need 0 < s < k")

    def anchors(words: Column) -> Column:
        def hash_at(width: int) -> Callable[[Column], Column]:
            return lambda at: F.xxhash64(*(words[at + step] for step in range(width)))

        def anchor(value: Column, at: Column) -> Column:
            return F.struct(value.alias("hash"), at.alias("at"))

        def closed(smers: Column) -> Column:
            def smallest_at_edge(at: Column) -> Column:
                edge = F.least(smers[at], smers[at + (k - s)])
                return edge == F.array_min(F.slice(smers, at + 1, k - s + 1))

            return F.filter(_window_starts(words, k), smallest_at_edge)

        def or_whole_text(starts: Column) -> Column:
            whole = F.array(anchor(F.xxhash64(words), F.lit(0)))
            chosen = F.transform(starts, lambda at: anchor(hash_at(k)(at), at))
            return F.when((F.size(starts) == 0) & (F.size(words) > 0), whole).otherwise(
                chosen
            )

        return _let(
            _let(F.transform(_window_starts(words, s), hash_at(s)), closed),
            or_whole_text,
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    return _let(F.transform(words, lambda word: F.xxhash64(word)), anchors)


def format_anchors(anchors: Column) -> Column:
    """Anchors as ``position:hash`` items, with the hash in hexadecimal, joined by spaces."""
    items = F.transform(anchors, lambda a: F.concat_ws(":", a["at"], F.hex(a["hash"])))
    return F.array_join(items, " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two texts' anchor hashes, from 0 to 1; 1 if both have none."""
    ours, theirs = left["hash"], right["hash"]
    shared = F.size(F.array_intersect(ours, theirs))
    either = F.size(F.array_union(ours, theirs))
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def best_alignment(left: Column, right: Column) -> Column:
    """Match two texts by position: ``struct<anchors: int, shift: int>``, or null if none match.

    ``shift`` is the displacement, in words from left to right, on which the most equal anchors
    agree, and ``anchors`` their number; of tied shifts the largest counts. Anchors that occur
    several times in a text have no single position and take no part.
    """

    def tagged(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda a: F.struct(
                a["hash"].alias("hash"), F.lit(side).alias("side"), a["at"].alias("at")
            ),
        )

    def shifts(merged: Column) -> Column:
        def is_pair(i: Column) -> Column:
            def differs(step: int) -> Column:
                return ~F.get(merged, i + step)["hash"].eqNullSafe(merged[i]["hash"])

            crosses = merged[i]["side"] < merged[i + 1]["side"]
            return crosses & ~differs(1) & differs(-1) & differs(2)

        pairs = F.filter(_window_starts(merged, 2), is_pair)
        return F.sort_array(
            F.transform(pairs, lambda i: merged[i + 1]["at"] - merged[i]["at"])
        )

    def most_common(values: Column) -> Column:
        def longest(ends: Column) -> Column:
            def run(end: Column, i: Column) -> Column:
                length = end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
                return F.struct(length.alias("anchors"), values[end].alias("shift"))

            return F.array_max(F.transform(ends, run))

        ends = F.filter(
            _window_starts(values, 1),
            lambda i: ~values[i].eqNullSafe(F.get(values, i + 1)),
        )
        return _let(ends, longest)

    merged = F.sort_array(F.concat(tagged(left, 0), tagged(right, 1)))
    return _let(_let(merged, shifts), most_common)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, not once per element of a lambda's array."""
    return F.transform(F.array(value), body)[0]


def _window_starts(items: Column, width: int) -> Column:
    """The positions at which ``width`` consecutive items fit."""
    last = F.size(items) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("array<int>")
    )
