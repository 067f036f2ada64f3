"""Parse e-mail and Markdown style quotes in messages. The number of leading ``>`` markers is a line's quote level.

Lines inside fenced code blocks and lines starting with ``>=`` are not treated as quotes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTE_PREFIX = r"^[ \t>]*>(?!=)"
_QUOTED_LINE = r"^[ \t]*>(?!=).*\n?"

# A fenced code block, closed by a fence at least as long or by the end of the text. Captured as group 1.
_CODE_BLOCK = r"(^[ \t]*(`{3,}+|~{3,}+)[^`\n]*\n(?s:.*?)(?:^[ \t]*\2[`~]*[ \t\r]*$|\z))"

# An attribution line such as "On Monday, Sam wrote:" is part of the quote it introduces. Checking the last character
# first skips the search for most lines.
_ATTRIBUTION = r"^(?=.*+(?<=[: \t\r])).{0,200}\b(?:wrote|writes):[ \t\r]*\n(?=(?:[ \t\r]*\n)?[ \t]*>(?!=))"

# Any character except a letter, digit, space, newline or sentence-ending punctuation.
_NOISE = r"[^a-z \n\p{L}\p{N}](?<![.!?](?=\s))"


def _has_quote(text: Column) -> Column:
    return text.contains(">") & text.rlike(f"(?md){_QUOTED_LINE}")


def _remove_outside_code(text: Column, line: str) -> Column:
    return F.regexp_replace(text, f"(?md){_CODE_BLOCK}|{line}", "$1")


def _strip_attributions(text: Column) -> Column:
    may_have_attribution = text.contains("wrote:") | text.contains("writes:")
    return F.when(
        may_have_attribution, _remove_outside_code(text, _ATTRIBUTION)
    ).otherwise(text)


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and their attributions, then trim whitespace. Texts without quotes are unchanged."""

    def trim_if_changed(unquoted: Column) -> Column:
        return F.when(unquoted != text, F.btrim(unquoted, F.lit(" \t\r\n"))).otherwise(
            text
        )

    # Wrap the expression in an array so it is evaluated only once.
    unquoted = F.array(_remove_outside_code(_strip_attributions(text), _QUOTED_LINE))
    return F.when(
        _has_quote(text), F.transform(unquoted, trim_if_changed)[0]
    ).otherwise(text)


def _split_lines(text: Column) -> Column:
    """Strip attributions and split the text into lines, keeping each fenced code block as one element."""
    has_code = text.contains("```") | text.contains("~~~")
    text = _strip_attributions(text)
    return F.when(
        has_code, F.regexp_extract_all(text, F.lit(f"(?md){_CODE_BLOCK}|^.*"), 0)
    ).otherwise(F.split(text, "\n"))


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _quote_level(line: Column) -> Column:
    return F.length(
        _replace_all(F.regexp_extract(line, _QUOTE_PREFIX, 0), {" ": "", "\t": ""})
    )


def passage_hashes(messages: DataFrame, key: str) -> DataFrame:
    """Return ``passages`` per ``key`` and quote ``level`` of ``text``, as structs of ``passage`` hash and ``n_chars``.

    Unquoted text is level 0. Passages are both the lines and the sentences of a level, so a quote still matches if it
    was truncated or rewrapped. They are normalised to lowercase letters and digits, and empty ones are dropped.
    """
    lines = messages.select(key, _split_lines(F.col("text")).alias("lines"))
    lines = lines.withColumn("levels", F.transform("lines", _quote_level))
    level_lines = F.zip_with(
        "lines",
        "levels",
        lambda line, level: F.when(level == F.col("level"), line).otherwise(""),
    )

    # Normalise each level once, keeping newlines and sentence terminators, then split by line and by sentence.
    cleaned = F.regexp_replace(F.lower(F.array_join(level_lines, "\n")), _NOISE, "")
    body = _replace_all(cleaned, {" ": "", "!": ".", "?": "."}).alias("body")
    bodies = lines.withColumn("level", F.explode(F.array_distinct("levels"))).select(
        key, "level", body
    )
    by_line = F.split(_replace_all(F.col("body"), {".": ""}), "\n")
    by_sentence = F.split(_replace_all(F.col("body"), {"\n\n": ".", "\n": ""}), r"\.")

    def hash_passage(passage: Column) -> Column:
        return F.struct(
            F.xxhash64(passage).alias("passage"), F.length(passage).alias("n_chars")
        )

    passages = F.array_remove(F.array_union(by_line, by_sentence), "")
    return bodies.select(
        key, "level", F.transform(passages, hash_passage).alias("passages")
    )
