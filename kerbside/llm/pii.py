"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator checks them, and context words adjust their scores.
E-mail addresses, IPv4 addresses, card numbers and international phone numbers are always reported.
PII types that resemble ordinary numbers are reported only with supporting context.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kerbside.llm.batches import chunked_udf, with_struct_fields

FINDINGS_SCHEMA = (
    "pii array<struct<kind: string, start: bigint, end: bigint, score: double>>"
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "invoice isbn order serial sku tracking version".split()
)
# Characters allowed in the local part of an e-mail address.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LETTERS = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile("[^0-9]+")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type. Texts without any of the characters in ``needs`` are skipped."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str
    needs: str = string.digits


def regex_finder(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Return a finder that yields the spans of the leftmost non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans, scanning from the @ because a left-to-right search is quadratic on long runs of letters."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


_find_iban_candidates = regex_finder(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming invalid matches because a trailing word can look like another group."""
    for start, end in _find_iban_candidates(text):
        while not mod_97(text[start:end]) and " " in text[start:end]:
            end = text.rindex(" ", start, end)
        yield start, end


def _digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    return lambda span: min_digits <= len(
        digits := _NOT_DIGITS.sub("", span)
    ) <= max_digits and check(digits)


def _is_valid_ipv4(span: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in span.split(".")
    )


def _is_valid_ipv6(span: str) -> bool:
    try:
        return not ipaddress.IPv6Address(span).is_reserved
    except ValueError:
        return False


def _is_valid_ssn(digits: str) -> bool:
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _is_valid_nhs_number(digits: str) -> bool:
    return (
        sum(int(digit) * (10 - position) for position, digit in enumerate(digits)) % 11
        == 0
    )


def _is_valid_dni(span: str) -> bool:
    return _DNI_LETTERS[int(span[:8]) % 23] == span[-1]


def _standalone_finder(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Return a finder for matches that are not part of a longer word or number."""
    return regex_finder(
        rf"(?=[0-9(])(?<![\w+])(?<![0-9)][ .-])(?:{pattern})(?!\w|[ .-][0-9])"
    )


_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        _find_emails,
        bool,
        0.9,
        "contact correo courriel email mail",
        needs="@",
    ),
    Recognizer(
        "ip",
        regex_finder(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        _is_valid_ipv4,
        0.75,
        "address client host ip",
    ),
    Recognizer(
        "card",
        regex_finder(r"[0-9](?:[ -]?[0-9])+"),
        _digit_validator(12, 19, luhn),
        0.8,
        "card carte credit debit visa",
    ),
    Recognizer(
        "phone",
        regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_validator(9, 15),
        0.75,
        _PHONE_WORDS,
        needs="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban", _find_ibans, mod_97, 0.85, "account bank compte cuenta iban konto"
    ),
    Recognizer(
        "ipv6",
        regex_finder(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        _is_valid_ipv6,
        0.6,
        "address client host ip ipv",
        needs=":",
    ),
    Recognizer(
        "ssn",
        _standalone_finder(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _digit_validator(9, 9, _is_valid_ssn),
        0.55,
        "social ssn",
    ),
    Recognizer(
        "sin",
        _standalone_finder(r"[0-9]{3}(?:[ -]?[0-9]{3}){2}"),
        _digit_validator(9, 9, luhn),
        0.3,
        "insurance nas sin",
    ),
    Recognizer(
        "nhs",
        _standalone_finder(r"(?:[0-9]{3}[ -]?){2}[0-9]{4}"),
        _digit_validator(10, 10, _is_valid_nhs_number),
        0.3,
        "nhs patient",
    ),
    Recognizer(
        "dni",
        _standalone_finder(r"[0-9]{8}-?[A-Z]"),
        _is_valid_dni,
        0.6,
        "dni documento identidad nif",
    ),
    Recognizer(
        "local_phone",
        _standalone_finder(r"\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]{2,4}){2,4}"),
        _digit_validator(7, 12),
        0.2,
        _PHONE_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` column with the validated spans in the full ``text`` that score at least ``min_score``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``score``. Spans are
    sorted by start, then by recognizer order, and different kinds may overlap. Null or empty text has no
    spans. All rows are preserved, including duplicates, and an existing ``pii`` column is overwritten.
    Empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs,
        chunked_udf(partial(_find_pii, tuple(recognizers), min_score), FINDINGS_SCHEMA)(
            "text"
        ),
    )


def redact_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``<EMAIL>``. Nulls are preserved.

    Overlapping spans are merged and labelled with the kind of the first.
    """
    return chunked_udf(partial(_redact, tuple(recognizers), min_score), "text string")(
        text
    )["text"]


def _find_spans(
    recognizers: Sequence[Recognizer], min_score: float, text: str
) -> list[tuple[str, int, int, float]]:
    spans = []
    for recognizer in recognizers:
        if not any(character in text for character in recognizer.needs):
            continue
        for start, end in recognizer.propose(text):
            if (
                recognizer.confirm(text[start:end])
                and (score := _score_span(recognizer, text, start, end)) >= min_score
            ):
                spans.append((recognizer.kind, start, end, score))
    return sorted(spans, key=lambda span: span[1])


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - _CONTEXT_BEFORE) : start]} {text[end : end + _CONTEXT_AFTER]}"
    context_words = set(_LETTERS.findall(context.lower()))
    has_positive = not context_words.isdisjoint(recognizer.context.split())
    has_negative = not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
    return min(
        1.0,
        round(recognizer.score + _SUPPORT * has_positive - _DOUBT * has_negative, 6),
    )


def _find_pii(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> dict:
    return {
        "pii": [
            _find_spans(recognizers, min_score, text or "")
            for text in texts.to_pylist()
        ]
    }


def _redact(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> dict:
    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in _find_spans(recognizers, min_score, text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    return {"text": [text and redact_text(text) for text in texts.to_pylist()]}
