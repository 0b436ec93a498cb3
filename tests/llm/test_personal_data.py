"""Test PII detection and masking. All addresses and numbers here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarelens.llm import queries
from rarelens.llm.deobfuscation import Normaliser
from rarelens.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tests.llm.corpora import make_documents_df, sorted_rows

NORMALISE = Normaliser()
CARD_NUMBER = "4111 1111 1111 1111"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(AT)example(.)org"),
    ("email", "jo dot doe at mail.example dot org"),
    ("email", "jo AT example.org"),
    ("email", "jo_at_example_dot_org"),
    ("email", "jo&#64;example&#46;org"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jо@еxample.оrg"),
    ("email", "jo\u200b@\u200bexample.org"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "١٩٢.٠.٢.٧"),
    ("card", "four triple one 1111\u20111111 one-one-ONE-one"),
    ("card", "④111 1111 1111 111one"),
    ("phone", "plus one two oh two, double five five, zero one nine nine"),
    ("phone", "+49 drei null 555 null eins zwei"),
    ("phone", "＋𝟏 202 555 0199"),
]


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in reversed(match[0]) if c.isdigit()]
            luhn_sum = sum(
                int(c) for i, d in enumerate(digits) for c in str(d * (1 + i % 2))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


TEXT_FRAGMENTS = [
    *"a@._- +(1é",
    "a@b.c",
    "0255",
    "256",
    "1.2.3",
    CARD_NUMBER,
    "+1202555",
    " at ",
    " dot ",
    "two",
]


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "\u200b", "[at]", "７"]), max_size=14
    ).map("".join)
)
def test_plain_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = find_spans(text, NORMALISE)
    assert [span[:3] for span in spans if not span.disguised] == list(
        reference_spans(text)
    )
    assert len({span[:3] for span in spans}) == len(spans)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "🙂 Two\u200b or three dot points: "
    spans = find_spans(f"{prefix}{disguise}; or {disguise}.", NORMALISE)
    start_offsets = len(prefix), len(prefix) + len(disguise) + len("; or ")
    assert spans == [
        (kind, start, start + len(disguise), True) for start in start_offsets
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org, or meet me at noon. One or two came at five.",
        "The dot com years: plus 3 percent in version 1.2.3",
        "Un 411111111111111 et un autre",
        "Обычный текст без адресов, 漢字。かな",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text, NORMALISE) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "@a.b", "+1 ", "one ", " at a.a", "[", " "]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    spans = find_spans(unit * 200_000 + "; jo [at] example.org", NORMALISE)
    assert (
        any(span.disguised for span in spans) and time.process_time() - start_time < 20
    )


def test_masking_merges_overlapping_spans(spark):
    texts = [
        f"jo dot doe@example.org paid by {CARD_NUMBER}.",
        "call +1.202.55.199",
        None,
        "clean",
    ]
    masked = (
        mask_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in masked] == [
        "<EMAIL> paid by <CARD>.",
        "call <PHONE>",
        "",
        "clean",
    ]
    assert [len(row.spans) for row in masked] == [3, 2, 0, 0]


def test_finds_no_pii_in_edge_case_rows(odd_docs, odd_rows):
    actual = (
        find_personal_data(odd_docs)
        .select("doc_id", "text", "spans", "_result")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (*row[:2], [], "extra") for row in odd_rows
    )


def test_personal_data_spans_match_reference_on_sample_documents(spark, small_tables):
    expected = []
    for doc in spark.read.parquet(f"{small_tables}/documents.parquet").collect():
        spans = list(reference_spans(doc.text or ""))
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append((doc.doc_id, *counts, digest, serialised_spans, 0))
    actual = queries.personal_data_spans(spark, small_tables).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
    assert all(any(row[f"n_{kind}"] for row in actual) for kind in PII_KINDS)
