"""PII detection and masking.

Regexes find candidate spans, checksums and range checks validate them, and context words raise or lower their score.
Every pattern runs in time linear in the text length. Each text is scanned independently, so no shuffle is needed.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.documents import text_or_empty
from doorstep.llm.spans import scan_texts

# Validated spans of these kinds are reported regardless of score.
BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Context words that raise or lower a match's score, in English, Portuguese, Spanish, French and German.
_EMAIL_CONTEXT_WORDS = frozenset(
    {"email", "mail", "contact", "contato", "correo", "courriel", "kontakt"}
)
_IP_CONTEXT_WORDS = frozenset(
    {"ip", "address", "host", "client", "login", "endereço", "dirección", "adresse"}
)
_CARD_CONTEXT_WORDS = frozenset(
    {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "cartão",
        "tarjeta",
        "carte",
        "karte",
    }
)
_PHONE_CONTEXT_WORDS = frozenset(
    {
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefone",
        "teléfono",
        "téléphone",
        "telefon",
    }
)
_BANK_CONTEXT_WORDS = frozenset(
    {"iban", "account", "bank", "transfer", "conta", "cuenta", "compte", "konto"}
)
_NATIONAL_ID_CONTEXT_WORDS = frozenset(
    {"ssn", "social", "security", "taxpayer", "cpf", "contribuinte"}
)
_NEGATIVE_CONTEXT_WORDS = frozenset(
    {"version", "build", "section", "order", "invoice", "serial", "isbn", "tracking"}
)

# Every recognizer requires an @, nine digits with optional separators, a dotted quad, an IBAN prefix or two nearby colons.
_PREFILTER_PATTERN = r"@|(?:[0-9][ ().-]*){9}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[A-Z]{2}[0-9]{2}|:[0-9A-Fa-f]{0,4}:"
_IBAN_GROUPS = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}"
_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class _Recognizer(NamedTuple):
    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: frozenset[str]


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its PII ``spans`` (``kind``, ``start``, ``end`` and ``score``).

    Spans are sorted by start offset, then by recognizer order. Spans of different kinds may overlap. A span that is not
    of a base kind must score at least ``min_score`` and must not be fully covered by earlier matches. Null or empty
    texts have no spans, texts are never truncated, and duplicate rows and null ids are scanned normally. Other columns
    are ignored regardless of name, and empty input returns no rows.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def detect_pii_udf(texts: pa.Array) -> pa.Array:
        return scan_texts(
            texts,
            _PREFILTER_PATTERN,
            lambda text: find_pii_spans(text, min_score),
            _SPAN_TYPE,
        )

    return docs.select(id_col, detect_pii_udf(text_or_empty(text_col)).alias("spans"))


def mask_pii(
    docs: DataFrame, min_score: float = MIN_SCORE, text_col: str = "text"
) -> DataFrame:
    """Replace each span reported by :func:`detect_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Null texts stay null, and all other text
    is unchanged. All rows and columns pass through regardless of column names, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def mask_pii_udf(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        masked_texts = [
            _mask_text(text.as_py(), min_score) for text in texts.filter(is_candidate)
        ]
        return pc.replace_with_mask(
            texts, is_candidate, pa.array(masked_texts, texts.type)
        )

    return docs.withColumn(
        text_col,
        F.when(F.col(text_col).isNotNull(), mask_pii_udf(text_or_empty(text_col))),
    )


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a single text, sorted by start offset."""
    spans, covered = [], bytearray(len(text))
    for recognizer in _RECOGNIZERS:
        for span in _run_recognizer(text, recognizer):
            if span.kind in BASE_KINDS or (
                span.score >= min_score and not all(covered[span.start : span.end])
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: span.start)


def passes_luhn(number: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(_extract_digits(number)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a valid length and passes the mod-97 checksum."""
    compact = account.replace(" ", "")
    as_number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(as_number) % 97 == 1


def passes_mod11(taxpayer: str) -> bool:
    """Return whether both check digits of a Brazilian taxpayer number (CPF) are valid."""
    digits = _extract_digits(taxpayer)
    sums = {
        end: sum(digit * (end + 1 - i) for i, digit in enumerate(digits[:end]))
        for end in (9, 10)
    }
    return len(set(digits)) > 1 and all(
        total * 10 % 11 % 10 == digits[end] for end, total in sums.items()
    )


def _run_recognizer(text: str, recognizer: _Recognizer) -> Iterator[Span]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.confirms(match[0]):
            start, end = match.span()
            context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
            context_words = set(_WORD_PATTERN.findall(context.lower()))
            evidence = bool(context_words & recognizer.context) - bool(
                context_words & _NEGATIVE_CONTEXT_WORDS
            )
            yield Span(
                recognizer.kind,
                start,
                end,
                round(recognizer.score + CONTEXT_WEIGHT * evidence, 2),
            )


def _mask_text(text: str, min_score: float) -> str:
    parts, cursor = [], 0
    for span in find_pii_spans(text, min_score):
        if span.start >= cursor:
            parts += (
                text[cursor : span.start],
                f"[{span.kind.partition('_')[0].upper()}]",
            )
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_card(value: str) -> bool:
    return 14 <= sum(map(str.isdigit, value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 10 <= sum(map(str.isdigit, value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        address = ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return not address.is_reserved and sum(map(bool, value.split(":"))) >= 3


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it does not match inside a longer word or number."""
    return rf"(?<!\w|[0-9][.-])(?:{pattern})(?!\w|[.-][0-9])"


# A leading lookbehind in a base pattern only skips start positions that must fail because the previous one did. The
# later recognizers also catch matches the greedy base patterns miss, such as a card number adjacent to another number.
_RECOGNIZERS = (
    _Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.7,
        _EMAIL_CONTEXT_WORDS,
    ),
    _Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.6, _IP_CONTEXT_WORDS
    ),
    _Recognizer(
        "card", r"[0-9]++(?:[ -][0-9]++)*+", _is_card, 0.7, _CARD_CONTEXT_WORDS
    ),
    _Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, _PHONE_CONTEXT_WORDS
    ),
    _Recognizer(
        "email_unicode",
        r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
        bool,
        0.7,
        _EMAIL_CONTEXT_WORDS,
    ),
    _Recognizer(
        "ip_v6",
        _with_word_boundaries(r"(?<!:)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    _Recognizer(
        "card_grouped",
        _with_word_boundaries(
            r"[0-9]{14,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"
        ),
        _is_card,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    _Recognizer(
        "phone_grouped",
        _with_word_boundaries(
            r"(?:(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?|\+[0-9]{1,3}[ .-][0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}"
        ),
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    _Recognizer(
        "phone_local",
        _with_word_boundaries(r"[0-9]{2,4}[ .-]?[0-9]{3,5}[ .-]?[0-9]{4}"),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    # A short word after an IBAN, such as EUR, looks like its final group, so match both with and without that group.
    _Recognizer(
        "iban",
        _with_word_boundaries(_IBAN_GROUPS + r" ?[A-Z0-9]{1,3}"),
        passes_mod97,
        0.7,
        _BANK_CONTEXT_WORDS,
    ),
    _Recognizer(
        "iban",
        _with_word_boundaries(_IBAN_GROUPS),
        passes_mod97,
        0.7,
        _BANK_CONTEXT_WORDS,
    ),
    _Recognizer(
        "cpf",
        _with_word_boundaries(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"),
        passes_mod11,
        0.7,
        _NATIONAL_ID_CONTEXT_WORDS,
    ),
    _Recognizer(
        "ssn",
        _with_word_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_ssn,
        0.4,
        _NATIONAL_ID_CONTEXT_WORDS,
    ),
)
