"""Term counts. A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.llm import corpus
from rarelens.llm.texts import (
    Bytes,
    binary_array,
    dense_ids,
    counts_to_offsets,
    run_starts,
    slice_batches,
)

# Tasks pre-aggregate chunks of this size, so the JVM receives each term once per chunk and group.
CHUNK_BYTES = 4 * 2**20


def count_terms(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count occurrences (``n``) and documents (``n_documents``) per ``term`` and ``by`` group.

    ``text`` and the ``by`` columns must be non-null strings.
    """

    def count_partition(batches):
        for chunk in _coalesce_batches(batches):
            group_ids = np.zeros(len(chunk), np.int64)
            for name in by:
                group_ids = dense_ids(group_ids * len(chunk) + dense_ids(chunk[name]))
            order = np.argsort(group_ids)
            chunk, group_ids = chunk.take(order), group_ids[order]
            terms, doc_idx = _split(chunk["text"])
            encoded = pc.dictionary_encode(terms)
            # Sorting by term and document also sorts by group, so every count is a run length.
            postings = np.sort(
                encoded.indices.to_numpy().astype(np.int64) << 32 | doc_idx
            )
            term_ids, doc_idx = postings >> 32, postings & 2**32 - 1
            starts = run_starts(term_ids << 32 | group_ids[doc_idx])
            bounds = np.append(starts, len(postings))
            keys = [chunk[name].take(doc_idx[starts]) for name in by]
            n_documents = np.diff(run_starts(postings).searchsorted(bounds))
            yield [
                *keys,
                encoded.dictionary.take(term_ids[starts]),
                np.diff(bounds),
                n_documents,
            ]

    schema = (
        "".join(f"{name} string, " for name in (*by, "term"))
        + "n long, n_documents long"
    )
    partial_df = corpus.map_batches(docs.select(*by, "text"), count_partition, schema)
    return partial_df.groupBy(*by, "term").agg(
        *(F.sum(c).alias(c) for c in ("n", "n_documents"))
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in order, along with the index of each term's source text."""
    raw = Bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    is_term_byte = (raw.data > 127) | (raw.data - np.uint8(ord("a")) < 26)
    bounds = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    starts, ends = bounds[::2], bounds[1::2]
    terms = binary_array(raw.data[is_term_byte], counts_to_offsets(ends - starts)).view(
        pa.large_string()
    )
    return terms, np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(raw.offsets))
    )
