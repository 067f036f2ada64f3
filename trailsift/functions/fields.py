"""Column expressions that parse raw log lines into fields, without trimming, case folding or normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one CSV field: either fully quoted with inner quotes doubled, or free of quotes and commas.
# Possessive quantifiers avoid backtracking, so long lines cannot overflow the stack.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_PLAIN_FIELD = r'(?:"[^",]*+"|[^",]*+)'


def is_present(column: str | Column) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    value = F.col(column) if isinstance(column, str) else column
    return value.isNotNull() & (value != "")


def split_comma_fields(line: str | Column) -> Column:
    """Remove all double quotes and split on every comma, including those inside quoted fields."""
    return F.split(F.replace(line, F.lit('"')), ",")


def split_backtick_fields(line: str | Column) -> Column:
    """Split a line on backticks, keeping empty and trailing fields."""
    return F.split(line, "`")


def split_bracketed_fields(line: str | Column) -> Column:
    """Drop the first and last characters of a line and split the rest on commas."""
    return F.split(F.substring(line, 2, F.length(line) - 2), ",")


def is_well_formed_csv(line: str | Column) -> Column:
    """Return whether the line is a comma-separated list of well-formed CSV fields."""
    return F.regexp_like(line, F.lit(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"))


def has_simple_leading_fields(line: str | Column, n_fields: int) -> Column:
    """Return whether the line is valid CSV whose first ``n_fields`` fields ``split_comma_fields`` parses correctly."""
    leading_pattern = ",".join([_PLAIN_FIELD] * n_fields)
    return F.regexp_like(line, F.lit(rf"\A{leading_pattern}(?:,{_CSV_FIELD})*+\z"))


def extract_csv_field(line: str | Column, position: int) -> Column:
    """Return the unquoted field at zero-based ``position`` of a valid CSV line, or null if it has too few fields."""
    pattern = rf"\A(?:{_CSV_FIELD},){{{position}}}({_CSV_FIELD})"
    unquoted = F.regexp_replace(F.regexp_extract(line, pattern, 1), r'\A"|"\z', "")
    return F.when(
        F.regexp_like(line, F.lit(pattern)),
        F.replace(unquoted, F.lit('""'), F.lit('"')),
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in an optimizer barrier so Spark does not inline the expression into each downstream filter."""
    return F.explode(F.array(value))
