"""Topics for documents that carry none, found in the corpus itself with SQL functions only.

What a text is about tends to recur in it, while long words rarely recur by chance (Church, 2000).
So a document's *key term* is the long word that it repeats most, and the commonest key terms are
the corpus's topics. A document belongs to the one that it mentions most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.llm import corpus

OTHER_TOPIC = "other"

# Runs of 7 to 40 letters, or two Han characters, since that script has no spaces.
_TERM_PATTERN = r"[\x{4E00}-\x{9FFF}]{2}|[\p{L}&&[^\x{3000}-\x{9FFF}]]{7,40}+"


def extract_key_term(text: Column) -> Column:
    """The lower-cased long word that occurs most, at least twice; of tied ones the last by code."""

    def longest_run(terms: Column) -> Column:
        def run_ends(term: Column, at: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(terms, at + 1)), at)

        def longest(ends: Column) -> Column:
            def run(end: Column, i: Column) -> Column:
                length = end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
                return F.when(length > 1, F.struct(length, end.alias("end")))

            return F.get(terms, F.array_max(F.transform(ends, run))["end"])

        return F.transform(
            F.array(F.array_compact(F.transform(terms, run_ends))), longest
        )[0]

    terms = F.sort_array(F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0))
    # Bound to a variable, an array is computed once and not once per element.
    return F.transform(F.array(terms), longest_run)[0]


def with_topics(docs: DataFrame, n_topics: int = 32) -> DataFrame:
    """Add ``topic``, one of ``n_topics``; of those mentioned equally often, the rarest.

    Texts are read whole. One that mentions no topic, or is null or empty, gets ``OTHER``.
    """
    terms = (
        docs.select(extract_key_term(corpus.text_or_empty()).alias("term"))
        .groupBy("term")
        .count()
    )
    # The null term is dropped last: as a filter, it would find every key term twice.
    commonest = terms.orderBy(F.isnull("term"), F.desc("count"), "term").take(n_topics)
    topics = [row.term for row in commonest if row.term]

    def most_mentioned(text: Column) -> Column:
        def mentions(topic: str) -> Column:
            lost = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(topic)))
            return lost / len(topic.encode())

        counts = [*map(mentions, topics), F.lit(0.0)]
        ranked = (
            F.struct(n.alias("n"), F.lit(i).alias("rank")) for i, n in enumerate(counts)
        )
        return F.get(
            F.lit([*topics, OTHER_TOPIC]), F.array_max(F.array(*ranked))["rank"]
        )

    lowered = F.array(F.lower(corpus.text_or_empty()))
    return corpus.store(
        docs.withColumn("topic", F.transform(lowered, most_mentioned)[0])
    )
