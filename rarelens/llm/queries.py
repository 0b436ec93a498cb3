"""Predefined reports for the corpus operators, each a function of ``(spark, folder)``.

Each reads the full ``documents`` (doc_id, text, lang, source) or ``pages`` (page_id, url, html)
table from ``folder``, and all but the source audit return one row per input row. Long outputs are
hashed so that runs are easy to compare. A ``*_SQL`` constant is the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.llm import bpe, mixing
from rarelens.llm.corpus import read_corpus_table, text_or_empty
from rarelens.llm.divergence import audit_sources
from rarelens.llm.exact_dedup import find_duplicates_within_corpus
from rarelens.llm.language import fit_language_model, identify_languages
from rarelens.llm.main_text import extract_main_text
from rarelens.llm.near_dedup import near_duplicate_classes
from rarelens.llm.personal_data import PII_KINDS, find_personal_data, format_spans
from rarelens.llm.substring_dedup import remove_repeated_passages
from rarelens.llm.suffix_dedup import remove_repeated_bytes
from rarelens.llm.token_alignment import align_tokenizers
from rarelens.llm.token_counts import count_tokens
from rarelens.llm.vocabularies import tokenizer_file
from rarelens.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
CONTEXT_TOKENS = 4096


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at an 80% similarity threshold and flag each cluster's representative."""
    clusters = near_duplicate_classes(read_corpus_table(spark, folder))
    is_representative = F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    return clusters.select("doc_id", "class_id", "class_size", is_representative)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% and holding out 25% for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, folder).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("not held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.to_json("languages").alias("languages"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals of 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(read_corpus_table(spark, folder), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document using a fresh cache, and flag documents over the context limit."""
    docs = read_corpus_table(spark, folder)
    cache_path = new_scratch_path(spark, "token-cache")
    docs_with_size = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    return count_tokens(
        docs_with_size, tokenizer_file(COUNTING_TOKENIZER), cache_path
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals of 13-word sequences that occur in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, folder), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT doc, place, word, coalesce(bool_or(repeats) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
    ), false) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT doc, doc_id FROM split) LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id
"""


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to token ids and decode it back to text."""
    tokenizer = tokenizer_file(ENCODING_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(read_corpus_table(spark, folder), tokenizer), tokenizer
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the row to keep in each group."""
    return find_duplicates_within_corpus(read_corpus_table(spark, folder)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = r"""
WITH described AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept, text_sha256
FROM described
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling probabilities that balance sources, languages and topics."""
    return mixing.calibrate(read_corpus_table(spark, folder)).select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "probability",
        "selected",
        "targets_met",
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and report corpus-wide support for its links."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    aligned = align_tokenizers(docs, *map(tokenizer_file, ALIGNED_TOKENIZERS))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    summary = aligned.documents.select(
        "row_id",
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        digest.alias("groups_sha256"),
    )
    return summary.join(aligned.support.hint("merge"), "row_id").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's divergence from same-language sources and its top 200 overused terms."""
    return audit_sources(
        read_corpus_table(spark, folder), min_documents=3, top_terms=200
    )


SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n, lang_n::HUGEINT AS lang_n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), rates AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000 * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), gaps AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM rates a JOIN rates b USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT a.lang, a.source, b.source AS item
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN gaps USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM rates WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII spans per document. Per-kind counts and the digest exclude obfuscated spans."""
    detected = find_personal_data(
        read_corpus_table(spark, folder).select("doc_id", "text")
    )
    detected = detected.withColumn(
        "base", F.filter("spans", lambda span: ~span["disguised"])
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base.kind", lambda span_kind: span_kind == kind)).cast(
            "long"
        )

    return detected.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_disguised"),
    )
