"""Transducers that undo common obfuscations of addresses and numbers while tracking offsets."""

from __future__ import annotations

import bisect
import operator
import re
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic letters, Greek letters and punctuation, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    "аеорсухіјѕԁһ": "aeopcyxijsdh",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αινορυ": "aivopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。｡·−": "...-",
}

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {"oh": "0"} | {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

# These are also common words, so they only count as digits alongside unambiguous digit names.
_AMBIGUOUS_DIGIT_NAMES = frozenset("oh null un uno dos sept".split())

_INVISIBLE_CHARS_PATTERN = (
    "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff\u20e3]+"
)


class Edit(NamedTuple):
    """A replacement's span in the output and the span it replaced in the input."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with the result of ``emit``, unless that is ``None``."""

    pattern: re.Pattern
    emit: Callable[[re.Match], str | None]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def replace(match: re.Match) -> str:
            if (replacement := self.emit(match)) is None:
                return match[0]
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits each transducer applied to produce it."""

    text: str
    history: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the source text."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


class Normaliser:
    """Normalises homoglyphs, invisible characters, spelled-out digits, then "at" and "dot"."""

    def __init__(self) -> None:
        self._homoglyphs = _homoglyphs()
        self._transducers = [
            Transducer(re.compile(_INVISIBLE_CHARS_PATTERN), lambda _: ""),
            *_build_digit_transducers(),
            *_build_punctuation_transducers(),
        ]

    def __call__(self, text: str) -> NormalisedText:
        # Homoglyph replacement is one-to-one, so offsets are unchanged.
        text = text if text.isascii() else text.translate(self._homoglyphs)
        history = []
        for transducer in self._transducers:
            text, edits = transducer.apply(text)
            history.append(edits)
        return NormalisedText(text, history)


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    if index := bisect.bisect_right(edits, position, key=operator.attrgetter("start")):
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _homoglyphs() -> dict[int, str]:
    """Map full-width, circled, bold, non-Latin and other lookalike characters to ASCII."""
    table = {}
    for character in map(chr, range(128, 0x20000)):
        by_category = {"Pd": "-", "Zs": " "}.get(unicodedata.category(character))
        replacement = str(unicodedata.digit(character, "")) or by_category
        replacement = replacement or unicodedata.normalize("NFKC", character)
        if len(replacement) == 1 and replacement.isascii():
            table[ord(character)] = replacement
    for homoglyphs, replacement in _HOMOGLYPHS.items():
        table.update(zip(map(ord, homoglyphs), replacement, strict=True))
    # Add identity entries for speed: each lookup miss raises an exception inside ``str.translate``.
    return {code_point: chr(code_point) for code_point in range(256)} | table


def _build_digit_transducers() -> list[Transducer]:
    initials = "".join(sorted({name[0] for name in (*_DIGIT_BY_NAME, *_REPEAT_COUNTS)}))
    digit = rf"(?:(?:{'|'.join(_REPEAT_COUNTS)}) )?(?:{'|'.join(_DIGIT_BY_NAME)})(?![^\W\d_])"
    digit_sequence = rf"(?<![^\W\d_])(?=[{initials}]){digit}(?:(?:, |[ ,-]){digit})*"

    def parse_digits(match: re.Match) -> str | None:
        words = re.findall(r"\w+", match[0].lower())
        if _AMBIGUOUS_DIGIT_NAMES.issuperset(words):
            return None
        repeats = (
            _REPEAT_COUNTS.get(previous_word, 1) for previous_word in ["", *words]
        )
        return "".join(
            _DIGIT_BY_NAME.get(word, "") * count for word, count in zip(words, repeats)
        )

    return [
        Transducer(re.compile(digit_sequence, re.IGNORECASE), parse_digits),
        Transducer(re.compile(r"[Pp](?<!\w.)(?i:lus) ?(?=[0-9])"), lambda _: "+"),
    ]


def _build_punctuation_transducers() -> list[Transducer]:
    """Build the transducers that restore obfuscated "@" and "." characters.

    A bare "at" is common in English, so it only matches before a domain with an obfuscated dot.
    """

    def delimited(word: str) -> str:
        return rf" ?[(\[{{<] ?(?i:{word}) ?[)\]}}>] ?|_(?i:{word})_"

    dot = delimited(r"dot|\.") + "| (?i:dot) |&#0*46;"
    label = "[A-Za-z0-9-]+"
    at = (
        delimited("at|@")
        + rf"|&#0*64;|%40| (?:AT|@) | [Aa]t (?={label}(?:\.{label})*(?:{dot}))"
    )
    return [
        Transducer(
            re.compile(
                rf"(?=[ (\[{{<_&%])(?<=[A-Za-z0-9])(?:{pattern})(?=[A-Za-z0-9])"
            ),
            lambda _, symbol=symbol: symbol,
        )
        for symbol, pattern in (("@", at), (".", dot))
    ]
