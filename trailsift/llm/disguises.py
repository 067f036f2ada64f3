"""Transducers that normalize obfuscated identifiers and map each output character back to its source offsets."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic letters, Greek letters, dashes and full stops, paired with the ASCII characters they resemble.
HOMOGLYPHS = (
    ("асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ", "acdehijopqswxyABCEHIJKMOPSTXY"),
    ("αικορυνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aikopuvABEHIKMNOPTXYZ"),
    ("‐‑‒–−。", "-----."),
)
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Used when both "at" and "dot" are bare words: TLDs accepted in addition to two-letter ones, two-letter English
# words accepted as a TLD only at the end of a clause, and words rejected as a hostname.
TOP_LEVEL_DOMAINS = (
    "app",
    "biz",
    "com",
    "dev",
    "edu",
    "example",
    "gov",
    "info",
    "int",
    "mil",
    "net",
    "org",
    "xyz",
)
SHORT_WORDS = (
    "am an as at be by do go he if in is it me my no of on or so to up us we".split()
)
DETERMINERS = "a an any each every her his its my one our some that the their these this those your".split()

_DIGIT_NAME = rf"\b(?:{'|'.join(DIGIT_NAMES)})\b"
_GAP = r"\s{0,4}"
_OPEN = rf"[\[({{<]{_GAP}"
_CLOSE = rf"{_GAP}[\])}}>]"
_MARKED_DOT = rf"(?:{_GAP}{_OPEN}(?:dot|\.){_CLOSE}{_GAP}|_dot_)"
_BARE_DOT = "(?: dot |-dot-)"
_DOT = f"(?:{_MARKED_DOT}|{_BARE_DOT})"
_HOST = "[a-z0-9.-]{1,253}"
_TLD = rf"(?:{'|'.join(TOP_LEVEL_DOMAINS)}|(?!(?:{'|'.join(SHORT_WORDS)})[\s'-]\w)[a-z]{{2}})\b"
_SPELLED_DOMAIN = (
    rf"{_HOST}(?: dot {_HOST}){{0,5}}(?:{_MARKED_DOT}[a-z]{{2}}|{_BARE_DOT}{_TLD})"
)
_HTML_ENTITY = "&(?:#[0-9]{2,6}|#x[0-9a-f]{2,5}|commat|period|plus);"
_UNUSUAL_CHAR = "[^\x00-\x7f\xc0-\xff]"

# Prefilter: without a match, no transducer can introduce a digit or an at sign. Behaves the same in Python and RE2.
OBFUSCATION_HINT_PATTERN = rf"{_UNUSUAL_CHAR}|(?i:{_DIGIT_NAME}|{_HTML_ENTITY}|{_BARE_DOT}|_dot_|{_OPEN}(?:at|dot|\.))"


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites every case-insensitive match of ``pattern`` and leaves the remaining text unchanged."""

    pattern: str
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted offsets. Equal-length rewrites map one to one."""
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            output = self.rewrite(match[0])
            if len(output) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return (
            re.sub(self.pattern, replace, text, flags=re.ASCII | re.IGNORECASE),
            edits,
        )


def _build_ascii_map() -> dict[int, str]:
    """Map homoglyphs, digits of all scripts, and fullwidth, bold or circled forms to their ASCII equivalents."""
    ascii_map = {}
    for code_point in range(0xA0, 0x20000):
        normalized = str(
            unicodedata.decimal(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(normalized) == 1 and normalized.isascii():
            ascii_map[code_point] = normalized
    return ascii_map | {
        ord(glyph): ascii_char
        for row in HOMOGLYPHS
        for glyph, ascii_char in zip(*row, strict=True)
    }


_ASCII_MAP = _build_ascii_map()

CHARACTER_TRANSDUCERS = (
    Transducer(_HTML_ENTITY, html.unescape),
    Transducer("%(?:40|2b|2e)", unquote),
    Transducer("[\xad\u200b-\u200f\u2060\ufeff]+", lambda _: ""),
    Transducer(f"{_UNUSUAL_CHAR}+", lambda text: text.translate(_ASCII_MAP)),
)
SPELLED_DIGIT_TRANSDUCERS = (
    Transducer(
        rf"(?:(?<=[0-9])[ -])?{_DIGIT_NAME}(?:[ -](?=[0-9]|{_DIGIT_NAME}))?",
        lambda name: str(DIGIT_NAMES.index(name.strip(" -").lower())),
    ),
    # Treat "oh" as zero only when it is adjacent to a digit.
    Transducer(
        r"(?<=[0-9])(?:[ -]oh\b){1,15}(?:[ -](?=[0-9]))?|\b(?:oh[ -]){1,15}(?=[0-9])",
        lambda text: "0" * text.lower().count("oh"),
    ),
)
PUNCTUATION_TRANSDUCERS = (
    Transducer(r"\bplus ?(?=[0-9])", lambda _: "+"),
    # A bare "at" is an ordinary word, so rewrite it only before a domain with an obfuscated dot.
    # An "@" surrounded by spaces is rewritten before any domain.
    Transducer(
        rf"{_GAP}{_OPEN}(?:at|@){_CLOSE}{_GAP}"
        rf"|(?<=[a-z0-9])(?: at |_at_|-at-)(?!(?:{'|'.join(DETERMINERS)})[ -]dot)(?={_SPELLED_DOMAIN})"
        rf"|(?<=[a-z0-9]) @ (?={_HOST}(?:\.|{_DOT})[a-z]{{2}})",
        lambda _: "@",
    ),
    Transducer(rf"(?<=[a-z0-9]){_DOT}(?=[a-z0-9])", lambda _: "."),
)


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    if n_before := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[n_before - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


@dataclass(frozen=True)
class NormalizedText:
    """Normalized text, with each applied transducer's ``edits`` for mapping offsets back to the source."""

    text: str
    edits: tuple[list[Edit], ...] = ()

    def after(self, transducers: Sequence[Transducer]) -> NormalizedText:
        """Return a new ``NormalizedText`` with ``transducers`` applied in order."""
        text, edits = self.text, list(self.edits)
        for transducer in transducers:
            text, new_edits = transducer.apply(text)
            edits.append(new_edits)
        return NormalizedText(text, tuple(edits))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span, in code points, of ``text[start:end]``. The slice must not be empty."""
        for edits in reversed(self.edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def iter_normalized_texts(source: str) -> Iterator[NormalizedText]:
    """Yield deobfuscated ``source``, first with number words unchanged, then with them as digits if there are any.

    Both variants are needed because a number word next to an identifier may belong to it or to the sentence.
    """
    normalized = NormalizedText(source).after(CHARACTER_TRANSDUCERS)
    yield normalized.after(PUNCTUATION_TRANSDUCERS)
    if (
        with_digits := normalized.after(SPELLED_DIGIT_TRANSDUCERS)
    ).text != normalized.text:
        yield with_digits.after(PUNCTUATION_TRANSDUCERS)
