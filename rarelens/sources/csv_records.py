"""Read CSV records in parallel, including those with line breaks in quoted fields.

Spark's multi-line reader uses one task per file and provides no line numbers. This reader divides
files into input splits like plain text. A task cannot know whether its split starts inside quotes,
so it speculatively tracks both states (Ge et al., SIGMOD 2019) and merges the lines that belong to
the same record in both. A prefix scan over the splits then resolves the actual state. Only the few
records that span a split or batch boundary, or that depend on the initial state, are reassembled
with a shuffle.

A quote opens a quoted field only at the start of the field, so a stray quote, as in ``5" disk``,
is treated as a literal.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions import csv_text
from rarelens.session import SMALL_ARROW_BATCH_CONF, apply_conf_defaults
from rarelens.sources.scratch import materialise
from rarelens.sources.text_splits import (
    number_lines,
    read_lines,
    up_to_split,
    with_positions,
)

_POSITION_COLUMNS = ["_path", "_start", "_task", "_split", "_position"]

# For a split that starts outside (0) or inside (1) quotes: whether the fragment ends inside quotes,
# and the start position of its record, or -1 if the record started in an earlier split.
_FRAGMENT_SCHEMA = (
    "text string, lines long, open0 boolean, began0 long, open1 boolean, began1 long"
)


def read_records(spark: SparkSession, folder: str, max_lines: int) -> DataFrame:
    """Return each record's ``file_name``, starting ``line_no``, ``row_id`` and ``text``.

    Lines end in LF or CRLF. A record is ``unclosed`` if its quotes are still open at the end of the
    file or after ``max_lines`` lines; its text is then truncated.
    """
    apply_conf_defaults(spark, SMALL_ARROW_BATCH_CONF)
    line = F.col("line_text")
    lines_df = with_positions(read_lines(spark.read, folder, only_lf=True)).select(
        *_POSITION_COLUMNS,
        line,
        csv_text.ends_inside_quotes(line, starts_inside=False).alias("opens"),
        csv_text.ends_inside_quotes(line, starts_inside=True).alias("stays"),
    )
    fragments_df = lines_df.mapInArrow(
        _join_lines,
        f"{lines_df.select(_POSITION_COLUMNS).schema.toDDL()}, {_FRAGMENT_SCHEMA}",
    )
    split_aggs = {"size": F.sum("lines")}
    for state in "01":
        split_aggs[f"open{state}"] = F.max_by(f"open{state}", "_position")
        split_aggs[f"began{state}"] = F.max(f"began{state}")
    numbered_df = number_lines(
        fragments_df, folder, split_aggs, _split_state_columns()
    ).lines

    record_start = _select_by_quote_state("began")
    line_no = F.col("line_no")
    line_offset = F.when(
        record_start >= 0, F.col("_position") - record_start
    ).otherwise(line_no - F.col("_carried"))
    numbered_df = numbered_df.select(
        "file_name",
        *((F.col(name) - line_offset).alias(name) for name in ("line_no", "row_id")),
        "text",
        (
            _select_by_quote_state("open") | (line_offset + F.col("lines") > max_lines)
        ).alias("unclosed"),
        line_offset.alias("depth"),
    )
    is_complete = (F.col("depth") == 0) & ~F.col("unclosed")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("depth", "text")))["text"]
    text = F.substring_index(F.array_join(sorted_fragments, "\n"), "\n", max_lines)
    reassembled_df = (
        numbered_df.filter(~is_complete & (F.col("depth") < max_lines))
        .groupBy("file_name", "line_no", "row_id")
        .agg(text.alias("text"), F.every("unclosed").alias("unclosed"))
    )
    return (
        numbered_df.filter(is_complete)
        .drop("depth")
        .unionByName(materialise(reassembled_df))
    )


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("_inside"), F.col(f"{prefix}1")).otherwise(F.col(f"{prefix}0"))


def _split_state_columns() -> dict[str, Column]:
    """Build the columns that resolve each split's initial quote state.

    ``_inside`` is true if the split starts inside quotes. ``_carried`` is the first line number of
    the record continued from an earlier split.

    A split either resets the state (its end state is independent of its initial state), preserves
    it or flips it. The current state is therefore the state after the last reset, with all later
    flips applied.
    """
    is_reset = F.col("open0") == F.col("open1")
    ends_in_quotes = F.col("open0").cast("long")
    last_reset = F.last(
        F.when(is_reset, ends_in_quotes + F.col("flips")), ignorenulls=True
    )
    state = (
        F.coalesce(up_to_split(last_reset, -1), F.lit(0))
        + F.col("flips")
        - F.col("flip")
    )
    record_start = _select_by_quote_state("began")
    return {
        "flip": F.when(is_reset, 0).otherwise(ends_in_quotes),
        "flips": up_to_split(F.sum("flip")),
        "_inside": state % 2 == 1,
        "_carried": up_to_split(
            F.max(F.when(record_start >= 0, F.col("line_no") + record_start)), -1
        ),
    }


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        if len(batch)
        for chunk in _slice_batch_by_split(batch)
    )
    for _, split_chunks in itertools.groupby(
        chunks, lambda chunk: chunk["_split"][0].as_py()
    ):
        candidate_states = [(False, -1), (True, -1)]
        for chunk in split_chunks:
            traces = [_track_quote_state(chunk, *state) for state in candidate_states]
            candidate_states = [
                (in_quotes[-1], record_starts[-1])
                for in_quotes, record_starts in traces
            ]
            record_continues = (traces[0][0] & traces[1][0])[:-1]
            offsets = np.flatnonzero(
                np.concatenate([[True], ~record_continues, [True]])
            )
            text = chunk["line_text"]
            grouped_lines = pa.LargeListArray.from_arrays(offsets, text)
            fragments = {
                name: chunk[name].take(offsets[:-1]) for name in _POSITION_COLUMNS
            }
            fragments["text"] = pc.binary_join(
                grouped_lines, pa.scalar("\n", text.type)
            )
            fragments["lines"] = np.diff(offsets)
            for i, trace in enumerate(traces):
                fragments[f"open{i}"], fragments[f"began{i}"] = (
                    values[offsets[1:] - 1] for values in trace
                )
            yield pa.record_batch(fragments)


def _slice_batch_by_split(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    boundaries = np.flatnonzero(np.diff(batch["_split"].to_numpy())) + 1
    return [
        batch[start:end]
        for start, end in itertools.pairwise([0, *boundaries, len(batch)])
    ]


def _track_quote_state(
    chunk: pa.RecordBatch, in_quotes: bool, record_start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends inside quotes, and the start position of its record.

    Applies the prefix scan of ``_split_state_columns`` to lines instead of splits.
    """
    opens_quote, stays_quoted = (
        chunk[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    ends_in_quotes = np.append(in_quotes, opens_quote)
    is_reset = np.append(True, opens_quote == stays_quoted)
    flips = np.cumsum(ends_in_quotes & ~is_reset)
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    states = (ends_in_quotes[last_reset] + flips - flips[last_reset]) % 2 == 1
    record_starts = np.where(states[:-1], record_start, chunk["_position"].to_numpy())
    return states[1:], np.maximum.accumulate(record_starts)
