"""Build a deduplicated, balanced and tokenised training corpus from raw documents.

Each stage takes the session, the previous stage's output, and the input table directory.
All but the last return the ``documents`` columns and preserve any extra columns, regardless of
name. Every stage processes texts without truncation and accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.llm import bpe, exact_dedup, language, mixing, near_dedup
from rarelens.llm.corpus import dropping_shuffle_files, read_corpus_table
from rarelens.llm.queries import ENCODING_TOKENIZER
from rarelens.llm.vocabularies import tokenizer_file
from rarelens.sources.scratch import new_scratch_path, scratch_scope
from rarelens.sources.stored import StoredTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep texts in a known language.

    Texts are dropped if they are null, contain no letters, or have under 40% of their words in the
    dominant language (e.g. an even mix of three). A null ``lang`` is filled with the prediction,
    with ties resolved to the first label. Duplicate rows and null ids are preserved. If no document
    is labelled, the result is empty.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the longest.

    Ties are broken by smallest id, nulls last. Null, empty and blank texts are treated as equal.
    """
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.find_duplicates_within_corpus(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of texts with at least 80% similarity.

    Null, empty and blank texts form one cluster. Null ids sort last, and identical rows are
    deduplicated.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to rebalance sources, languages and topics, treating null as its own category.

    A null or empty text has zero weight and is sampled at the rate of its (source, language, topic)
    stratum; it is dropped if the whole stratum has no text. Duplicate rows are kept or dropped
    together.
    """
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded`` (the text a model sees).

    Null or empty texts produce no tokens. All rows are kept, and existing columns with those names
    are overwritten.
    """
    encoded = bpe.encode(docs, tokenizer_file(ENCODING_TOKENIZER), and_decode=True)
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet.

    If ``output`` is set, an interrupted run resumes after its last completed stage, provided the
    input is unchanged. Otherwise only the final result is kept, in the shared scratch directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    if output is not None:
        n_rows, checksum = docs.selectExpr(
            "count(*)", "hex(bit_xor(xxhash64(*)))"
        ).first()
        folders = [f"{output}/input-{n_rows}-{checksum}/{name}" for name, _ in STAGES]
        return _run_stages(spark, docs, sf_dir, folders)
    final_path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        folders = [new_scratch_path(spark, name) for name, _ in STAGES[:-1]]
        return _run_stages(spark, docs, sf_dir, [*folders, final_path])


def _run_stages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folders: list[str]
) -> DataFrame:
    for (_, stage), folder in zip(STAGES, folders, strict=True):
        stage_table = StoredTable(spark, folder)
        if not stage_table.exists():
            with scratch_scope(spark), dropping_shuffle_files(spark):
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
