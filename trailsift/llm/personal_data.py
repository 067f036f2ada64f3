"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

Each text is scanned as is, and again after normalisation by ``disguises``. Additional matches from the normalised
text are mapped back to source offsets. This is a single narrow transformation with no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trailsift.llm.disguises import OBFUSCATION_HINT_PATTERN, iter_normalized_texts
from trailsift.llm.words import prepare_for_python_workers

KINDS = ("email", "ip", "card", "phone")

# PII patterns. An e-mail address is a run of ``LOCAL_PART`` characters followed by ``DOMAIN``.
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NEXT_WORD = re.compile(" [A-Za-z]")

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class PiiSpan(NamedTuple):
    """A PII match at code points ``[start, end)``. ``disguised`` means it was only detected after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not retried."""
    # Match the domain first and extend left, since a left-to-right search is quadratic on long words.
    search_start = 0
    for domain in DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(LOCAL_PART)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()
    for kind, pattern, is_valid in (
        ("ip", IP, _is_ip),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_phone_with_trailing_word(
    text: str, span: tuple[str, int, int], detected: set[tuple[str, int, int]]
) -> bool:
    """Whether ``span`` is a phone number already ``found`` and one more word, as in "+1 202 555 0142 two days ago"."""
    kind, start, end = span
    return (
        kind == "phone"
        and (kind, start, text.rfind(" ", start, end)) in detected
        and bool(_NEXT_WORD.match(text, end))
    )


def find_pii_spans(text: str) -> list[PiiSpan]:
    """Return all PII spans in ``text``, sorted by start, kind (in ``KINDS`` order) and end."""
    plain_spans = set(_detect_pii(text))
    detected = set(plain_spans)
    for variant in (
        variant for variant in iter_normalized_texts(text) if variant.text != text
    ):
        source_spans = (
            (kind, *variant.source_span(start, end))
            for kind, start, end in _detect_pii(variant.text)
        )
        detected |= {
            span
            for span in source_spans
            if not _is_phone_with_trailing_word(text, span, detected)
        }
    spans = (PiiSpan(*span, disguised=span not in plain_spans) for span in detected)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _pii_candidate_mask(texts: pa.Array) -> pa.BooleanArray:
    """Flag texts that may contain PII.

    Every match has a digit or an at sign, possibly obfuscated, so one vectorised scan rules out most texts.
    """
    return pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
    ).fill_null(False)


def _find_spans_in_batch(texts: pa.Array) -> pa.Array:
    mask = _pii_candidate_mask(texts).to_pylist()
    return pa.array(
        [
            find_pii_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, mask)
        ],
        _SPANS,
    )


def _redact_batch(texts: pa.Array) -> pa.Array:
    mask = _pii_candidate_mask(texts)
    redacted = pa.array(
        (_redact_text(text.as_py()) for text in texts.filter(mask)), texts.type
    )
    return pc.replace_with_mask(texts, mask, redacted)


def find_personal_data(documents: DataFrame, name: str = "spans") -> DataFrame:
    """Add or replace column ``name`` with an array holding a ``PiiSpan`` for each match in ``text``.

    Each row is scanned in full and independently, so duplicate rows and other columns pass through unchanged. A null
    or empty text has no spans. Spans of different kinds may overlap, as may plain and obfuscated spans. Empty input
    returns no rows.
    """
    return prepare_for_python_workers(documents).withColumn(
        name, F.arrow_udf(_find_spans_in_batch, from_arrow_type(_SPANS))("text")
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a tag such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged under the first span's tag. All other characters are unchanged, and a null text stays
    null. Texts are never truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    return prepare_for_python_workers(documents).withColumn(
        "text", F.arrow_udf(_redact_batch, "string")("text")
    )
