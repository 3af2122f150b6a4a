"""Test PII detection against reference regexes and on extended PII kinds. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import pii
from doorstep.llm.pii import BASE_KINDS, mask_pii, find_pii_spans
from doorstep.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    sample_texts,
)

CARD = "4111111111111111"
PARTS = [
    *"ab@.-+_ ()0159:é\n",
    "a@b.c",
    "1.2.3.4",
    "256",
    CARD,
    "4111 1111 ",
    "+1 (202) 555-0147",
    "tel ",
    "2001:d::1",
]


def digits_of(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = digits_of(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits_of(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_base_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if span.kind in BASE_KINDS] == reference_spans(
        text
    )
    assert (
        not spans
        or pc.match_substring_regex(pa.array([text]), pii._PREFILTER_PATTERN)[0].as_py()
    )


def test_query_counts_and_hashes_base_spans(spark, medium_tables, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"\U0001f3e0 1.2.3.4@a.b_c@d.e {CARD} 529.982.247-25",
        *sample_texts(medium_tables),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted_by_id(personal_data_spans(spark, str(tmp_path))),
        texts,
        strict=True,
    ):
        expected = [":".join(map(str, span)) for span in reference_spans(text or "")]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.partition(":")[0] in REFERENCE_RULES
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("pay GB82 WEST 1234 5698 7654 32 now", ["iban"]),
        ("pay GB83 WEST 1234 5698 7654 32 now", []),
        ("pay BE68 5390 0754 7034 EUR 20", ["iban"]),
        ("529.982.247-25 and 529.982.247-26", ["cpf"]),
        (
            f"{CARD} 5500-0000-0000-0004 4111111111111112",
            ["card_grouped", "card_grouped"],
        ),
        ("+1 (202) 555-0147 192.168.100.200", ["phone_grouped", "ip"]),
        ("joão.silva@example.com", ["email_unicode", "email"]),
        ("from 2001:db8::8a2e:370:7334 at 10:20:30 in a::b", ["ip_v6"]),
        ("call 202-555-0147", ["phone_local"]),
        ("item 202-555-0147", []),
        ("call about order 202-555-0147", []),
        ("SSN: 078-05-1120, not 000-05-1120", ["ssn"]),
        ("part 078-05-1120", []),
        ("version 1.2.3.4", ["ip"]),
    ],
)
def test_detects_extended_kinds_using_checksums_and_context(text, kinds):
    assert [span.kind for span in find_pii_spans(text)] == kinds
    assert (
        not kinds
        or pc.match_substring_regex(pa.array([text]), pii._PREFILTER_PATTERN)[0].as_py()
    )


def test_context_raises_or_lowers_score():
    assert [
        find_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "at", "host")
    ] == [0.3, 0.6, 0.9]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a@", "+1(", "a:", "AB12"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000 + " @ ...")
    assert time.process_time() - start_time < 10


def test_masks_overlapping_spans_once_and_preserves_other_text(spark):
    cases = {
        f"é joão@example.com, {CARD}.": "é [EMAIL], [CARD].",
        "x 1.2.3.4@example.com y": "x [EMAIL] y",
    }
    masked_df = mask_pii(make_documents(spark, [*cases, *EDGE_CASE_TEXTS]).coalesce(1))
    assert [row["text"] for row in collect_sorted_by_id(masked_df)] == [
        *cases.values(),
        *EDGE_CASE_TEXTS,
    ]
