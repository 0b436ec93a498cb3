"""Tokenising batches of texts such that the tokenizer's library sees each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from rarelens.llm.texts import Bytes, binary_array, counts_to_offsets
from rarelens.llm.vocabularies import read_tokenizer

# An encoder forgets its words once they and their ids take this much.
MEMO_BYTES = 32 * 2**20

_IDS = pa.list_(pa.int32())

# New words go to the library in so many strings at once, of up to so many words each.
_STRINGS_AT_ONCE = 256
_JOINED_WORDS = 64


class Vocabulary:
    """A byte-level ``.json`` or a SentencePiece ``.model`` file, and the bytes of each of its ids.

    It encodes ``by_word`` if nothing in it can look across the space that follows a word.
    """

    def __init__(self, path: str | Path) -> None:
        self._model = read_tokenizer(path)
        self.is_byte_level = Path(path).suffix == ".json"
        entries = (
            _load_byte_level_vocab if self.is_byte_level else _load_sentencepiece_vocab
        )(self._model)
        self.spelling = pa.array(entries, pa.large_binary())
        self.sizes = pc.binary_length(self.spelling)
        inner_spaces = (entry for entry in entries if re.search(rb"[^ ] ", entry))
        spans_words = any(
            len(_word_ends(np.frombuffer(e, np.uint8))) for e in inner_spaces
        )
        self.by_word = not spans_words and (
            not self.is_byte_level or _is_plain_byte_level(self._model)
        )

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """A function of strings that open with a space, which SentencePiece adds by itself."""
        if not self.is_byte_level:
            pieces = sentencepiece.SentencePieceProcessor(model_proto=self._model)
            return lambda texts: pieces.encode(
                [text[1:] for text in texts], num_threads=1
            )
        # Each core already has a task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return lambda texts: [
            found.ids
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        spelled = pa.ListArray.from_arrays(ids.offsets, self.spelling.take(ids.values))
        return pc.binary_join(spelled, pa.scalar(b"", pa.large_binary()))


class WordEncoder:
    """Encoders that remember the words they have met. Broadcast, one serves a worker's tasks."""

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self.vocabularies = vocabularies
        self._encoders = None
        self._by_word = all(vocabulary.by_word for vocabulary in vocabularies)
        self._forget()

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        """For each vocabulary, the ids of texts that open with a space."""
        self._encoders = self._encoders or [
            each.encoder() for each in self.vocabularies
        ]
        if self._words.nbytes + sum(ids.nbytes for ids in self._ids) > MEMO_BYTES:
            self._forget()
        raw = Bytes(texts)
        is_bound = np.zeros(len(raw.data) + 1, bool)
        is_bound[_word_ends(raw.data)] = self._by_word
        # A space that ends a text stays with its word, since SentencePiece would see it as empty.
        is_bound[raw.offsets[1:] - 1] = False
        is_bound[raw.offsets] = True
        bounds = np.flatnonzero(is_bound)

        n_known = len(self._words)
        words = binary_array(raw.data, bounds)
        coded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words = coded.dictionary
        if len(new := self._words[n_known:]):
            learned = (self._encode(side, new) for side in range(len(self._ids)))
            self._ids = list(map(pa.concat_arrays, zip(self._ids, learned)))
        firsts = bounds.searchsorted(raw.offsets)
        by_word = (ids.take(coded.indices[n_known:]) for ids in self._ids)
        return [
            pa.ListArray.from_arrays(ids.offsets.take(firsts), ids.values)
            for ids in by_word
        ]

    def _encode(self, side: int, words: pa.Array) -> pa.ListArray:
        """A call costs as much as a word. Where tokens spell their bytes, words can share one."""
        vocabulary = self.vocabularies[side]
        encode = self._encoders[side]
        raw = Bytes(words)
        joins = np.zeros(len(raw.offsets), bool)
        if vocabulary.is_byte_level and vocabulary.by_word:
            joins = np.isin(raw.offsets, _word_ends(raw.data))
            joins[::_JOINED_WORDS] = False
        strings = (
            binary_array(raw.data, raw.offsets[~joins])
            .cast(pa.large_string())
            .to_pylist()
        )
        starts = range(0, len(strings), _STRINGS_AT_ONCE)
        blocks = (encode(strings[start : start + _STRINGS_AT_ONCE]) for start in starts)
        ids = pa.concat_arrays([pa.array(block, _IDS) for block in blocks])
        if not joins.any():
            return ids
        token_starts = counts_to_offsets(vocabulary.sizes.take(ids.values).to_numpy())
        return pa.ListArray.from_arrays(
            token_starts.searchsorted(raw.offsets), ids.values
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = [pa.array([], _IDS) for _ in self.vocabularies]


def _word_ends(data: np.ndarray) -> np.ndarray:
    """The spaces that surely follow no white space, which is ASCII or opens with C2, E1-E3."""
    spaces = np.flatnonzero(data[1:] == 32) + 1
    last, second, third = (data[np.maximum(spaces - back, 0)] for back in (1, 2, 3))
    return spaces[(last > 32) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))]


def _is_plain_byte_level(model: bytes) -> bool:
    tokenizer = Tokenizer.from_buffer(model)
    return (
        not tokenizer.normalizer
        and type(tokenizer.pre_tokenizer) is pre_tokenizers.ByteLevel
    )


def _load_byte_level_vocab(model: bytes) -> list[bytes]:
    """Printable bytes stand for themselves; the others, in order, for the characters from 256."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    others = [byte for byte in range(256) if byte not in printable]
    shifted = dict(enumerate(others, 256))
    tokenizer = Tokenizer.from_buffer(model)
    entries = (
        tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())
    )
    return [entry.translate(shifted).encode("latin-1", "replace") for entry in entries]


def _load_sentencepiece_vocab(model: bytes) -> list[bytes]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [
        (
            bytes.fromhex(piece[3:5])
            if pieces.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(map(pieces.id_to_piece, range(len(pieces))))
    ]
