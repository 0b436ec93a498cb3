"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after ``deobfuscation`` has normalised forms such as
``jo [at] example dot org`` or spelled-out digits. Additional matches from the second pass are
mapped back to offsets in the raw text. Rows are independent, and runtime is linear in text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.llm import corpus
from rarelens.llm.deobfuscation import Normaliser
from rarelens.llm.texts import slice_batches

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)

# Patterns for the four kinds of PII.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``; ``disguised`` if found only by normalising."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, a list of ``Span`` sorted in ``PII_KINDS`` order and then by position.

    Raw-text spans of the same kind never overlap, and an obfuscated span is added only if it covers
    more than a raw-text span of its kind. Null or empty texts have no spans. Texts are scanned in
    full, duplicate rows are kept, an existing ``spans`` column is overwritten, and empty input
    produces empty output.
    """
    normalise = Normaliser()

    def scan_batches(batches):
        for batch in slice_batches(batches):
            yield [[find_spans(text, normalise) for text in batch["text"].to_pylist()]]

    return corpus.with_computed_columns(
        docs, scan_batches, _SPANS_SCHEMA, text=corpus.text_or_empty()
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` as in ``find_personal_data`` and mask them in ``text``, e.g. as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Null text becomes an empty string.
    """
    normalise = Normaliser()

    def mask_batches(batches):
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            spans = [find_spans(text, normalise) for text in texts]
            yield [list(map(_mask_spans, texts, spans)), spans]

    return corpus.with_computed_columns(
        docs, mask_batches, f"text string, {_SPANS_SCHEMA}", text=corpus.text_or_empty()
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def find_spans(text: str, normalise: Normaliser) -> list[Span]:
    """Return the PII spans in a text, including obfuscated ones."""
    spans = list(_find_identifiers(text))
    normalised = normalise(text)
    if normalised.text == text:
        return spans
    for kind, start, end, _ in _find_identifiers(normalised.text):
        spans.append(Span(kind, *normalised.source_span(start, end), disguised=True))
    deduped = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(spans, key=lambda span: (span.start, span.disguised)):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            deduped.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return sorted(
        deduped, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield valid leftmost matches of each kind. Substrings of invalid matches are not retried."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP_RE, _is_ip_address),
        ("card", _CARD_RE, _is_card_number),
        ("phone", _PHONE_RE, _is_phone_number),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Scan backwards from each domain, as matching the mailbox first is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Check for 16 to 19 digits with a valid Luhn checksum."""
    digits = match.replace(" ", "").replace("-", "")
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
