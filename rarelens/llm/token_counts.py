"""Token counting with a content-addressed cache, so that no text is tokenised twice.

The cache is a Parquet directory of ``(tokenizer, content, n_tokens)``. Both keys are SHA-256
digests: ``tokenizer`` of the tokenizer file and library version, ``content`` of the normalised
text. Each entry is a pure function of its keys, so entries written by a failed, retried or
concurrent run are harmless.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarelens.frames import create_local_dataframe, deduplicate_by_key
from rarelens.llm import corpus
from rarelens.llm.texts import slice_batches
from rarelens.llm.vocabularies import broadcast_tokenizer
from rarelens.sources.folders import exists

_CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_SLICE_BYTES = 2**18


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    cache_path: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Add ``n_tokens`` for each full text, encoding only distinct texts missing from the cache.

    ``tokenizer_path`` is a ``.json`` file for the tokenizers library or a SentencePiece ``.model``.
    No special tokens are added, and truncation and padding are disabled. Before hashing and
    counting, nulls become empty strings (0 tokens) and then ``normalise`` is applied. New counts
    are eagerly appended to ``cache_path``.
    """
    spark = docs.sparkSession
    library = _LIBRARY_BY_SUFFIX.get(Path(tokenizer_path).suffix)
    if library is None:
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model tokenizer")
    model = broadcast_tokenizer(spark, tokenizer_path)
    tokenizer_hash = hashlib.sha256(
        f"{library} {version(library)} ".encode() + model.value
    ).hexdigest()

    def count_partition(batches):
        token_counter = _make_token_counter(library, model.value)
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield [
                batch["content"],
                token_counter(batch["text"].to_pylist()),
                [tokenizer_hash] * len(batch),
            ]

    text = normalise(corpus.text_or_empty())
    texts_df = docs.select(corpus.sha256(text).alias("content"), text.alias("text"))
    misses_df = deduplicate_by_key(texts_df, "content").join(
        _read_cached_counts(spark, cache_path, tokenizer_hash), "content", "anti"
    )
    new_counts_df = corpus.map_batches(misses_df, count_partition, _CACHE_SCHEMA)
    with corpus.dropping_shuffle_files(spark):
        new_counts_df.write.partitionBy("tokenizer").parquet(cache_path, mode="append")

    # Materialise the counts so that adaptive query execution can split skewed join partitions.
    counts_df = corpus.store(
        _read_cached_counts(spark, cache_path, tokenizer_hash).distinct()
    )
    return corpus.join_metadata(docs, counts_df, content=corpus.sha256(text))


def _read_cached_counts(
    spark: SparkSession, cache_path: str, tokenizer_hash: str
) -> DataFrame:
    cache_df = (
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
        if exists(spark, cache_path)
        else create_local_dataframe(spark, [], _CACHE_SCHEMA)
    )
    return cache_df.filter(F.col("tokenizer") == tokenizer_hash).select(
        "content", "n_tokens"
    )


def _make_token_counter(library: str, model: bytes) -> Callable[[list[str]], list[int]]:
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(processor.encode(text)) for text in texts]
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
