"""Byte-pair encoding and decoding with a ``tokenizers`` JSON file.

The file's normaliser and pre-tokeniser split text into words, and ``merge_tree`` applies the
merges. Texts are first split into chunks at spaces, so a task encodes each distinct chunk once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarelens.llm import corpus
from rarelens.llm.merge_tree import Merges
from rarelens.llm.texts import Bytes, binary_array, counts_to_offsets, slice_batches
from rarelens.llm.vocabularies import broadcast_tokenizer

# Memory limit for each task's chunk-to-tokens cache. Entries are never evicted.
MEMO_BYTES = 16 * 2**20

# Validation text for every tokenizer: no word may span a space that follows a visible character.
_PROBE = "It's 12 o'clock,  Mr. Éa \n ok ?! 3 4 a b"


def encode(
    docs: DataFrame, tokenizer: str | Path, and_decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching ``tokenizers`` output with ``add_special_tokens=False``.

    Special tokens that appear in the text map to their ids. Null or empty text produces no ids, and
    nothing is truncated or padded. Rows are encoded independently, without a shuffle. Only plain
    byte-level BPE tokenizers are supported, with or without an end-of-word suffix.

    ``and_decode`` also applies ``decode`` in the same pass, avoiding a second Python worker per
    task.
    """
    model = broadcast_tokenizer(docs.sparkSession, tokenizer)
    _require_supported(model.value)
    make_decoder = _decoder_factory(model) if and_decode else lambda: None

    def encode_batches(batches):
        encoder = _Encoder(json.loads(model.value))
        decoder = make_decoder()
        for batch in slice_batches(batches, 2**21):
            ids = encoder.encode(batch["text"])
            yield [ids, decoder(ids)] if decoder else [ids]

    schema = "token_ids array<int>" + ", decoded string" * and_decode
    return corpus.with_computed_columns(
        docs, encode_batches, schema, text=corpus.text_or_empty()
    )


def decode(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add ``decoded`` from ``token_ids``, matching ``tokenizers`` output with special tokens kept.

    If the tokenizer file has no decoder, tokens are joined with spaces. Unknown and null ids are
    skipped, and a null list decodes to ``""``.
    """
    make_decoder = _decoder_factory(broadcast_tokenizer(docs.sparkSession, tokenizer))

    def decode_batches(batches):
        decoder = make_decoder()
        return ([decoder(batch["token_ids"])] for batch in batches)

    ids = F.col("token_ids").cast("array<int>")
    return corpus.with_computed_columns(
        docs, decode_batches, "decoded string", token_ids=ids
    )


class _Encoder:
    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        # Single-character token ids by code point: row 0 within a word, row 1 at the end of a word.
        self._letters = np.full((2, 512), -1)
        for row, suffix in enumerate(("", model.get("end_of_word_suffix") or "")):
            for char in _bytes_to_unicode():
                self._letters[row, ord(char)] = vocabulary[char + suffix]

        overrides = {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        splitter = Tokenizer.from_str(json.dumps(spec | overrides))
        self._normalise = (
            splitter.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._known_chunks = pa.array([], pa.large_binary())
        self._known_tokens = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        raw = Bytes(texts)
        chunk_offsets = _chunk_bounds(raw)
        chunks = binary_array(raw.data, chunk_offsets).dictionary_encode()
        cache_indices = np.full(len(chunks.dictionary) + 1, -1)
        dict_indices = (
            pc.index_in(self._known_chunks, chunks.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices[dict_indices] = np.arange(len(dict_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(dict_indices) + np.arange(len(cache_misses))

        new_chunks = chunks.dictionary.take(cache_misses)
        new_tokens = self._encode_chunks(new_chunks.cast(pa.large_string()).to_pylist())
        all_tokens = pa.concat_arrays([self._known_tokens, new_tokens])
        if (
            all_tokens.nbytes + self._known_chunks.nbytes + new_chunks.nbytes
            <= MEMO_BYTES
        ):
            self._known_chunks = pa.concat_arrays([self._known_chunks, new_chunks])
            self._known_tokens = all_tokens
        tokens = all_tokens.take(cache_indices[chunks.indices.to_numpy()])
        offsets = tokens.offsets.take(np.searchsorted(chunk_offsets, raw.offsets))
        return pa.LargeListArray.from_arrays(offsets, tokens.values)

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        words, chunk_offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for part in self._around_special.split(chunk):
                if part in self._special:
                    # Use an arbitrary one-character word as a placeholder for the special token.
                    special_ids[len(words)] = self._special[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self._split(self._normalise(part))]
            chunk_offsets.append(len(words))
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._letters[0, code_points]
        symbols[offsets[1:] - 1] = self._letters[1, code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        tokens, offsets = self._merges.apply(symbols, offsets)
        return pa.LargeListArray.from_arrays(
            offsets[chunk_offsets], tokens.astype(np.int32)
        )


def _chunk_bounds(raw: Bytes) -> np.ndarray:
    """Return offsets of text boundaries and of spaces after a visible 1- or 2-byte character."""
    data = raw.data
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    is_boundary[raw.offsets] = True
    return np.flatnonzero(is_boundary)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _build_decode_table(spec: dict) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing null entry for out-of-range ids."""
    tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}

    def decode_token(token):
        is_byte_level = spec["decoder"] and all(char in char_to_byte for char in token)
        return bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()

    token_bytes = [
        decode_token(tokens[i]) if i in tokens else None for i in range(max(tokens) + 2)
    ]
    return pa.array(token_bytes, pa.binary())


def _decoder_factory(model: Broadcast) -> Callable[[], Callable[[pa.Array], list[str]]]:
    """Validate the decoder type eagerly and return a factory for per-task token id decoders."""
    decoder = json.loads(model.value)["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")

    def decode_ids(decode_table: pa.Array, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = decode_table.take(
            np.minimum(ids.astype(np.uint32), len(decode_table) - 1)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(token_lists, b"" if decoder else b" ")
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    return lambda: partial(decode_ids, _build_decode_table(json.loads(model.value)))


def _require_supported(file: bytes) -> None:
    spec = json.loads(file)
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and '"ByteLevel"' in json.dumps(spec["pre_tokenizer"])
        and not any(map(model.get, unsupported_options))
        and not any(
            " " in t["content"] or any(map(t.get, match_flags))
            for t in spec["added_tokens"]
        )
    )
    if is_supported:
        reference = Tokenizer.from_str(
            json.dumps(spec | {"truncation": None, "padding": None})
        )
        expected = reference.encode(_PROBE, add_special_tokens=False).ids
        is_supported = _Encoder(spec).encode(pa.array([_PROBE])).to_pylist() == [
            expected
        ]
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
