"""Column expressions for strings. Lengths and truncation are measured in Unicode code points."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    like,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    substring,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor ''. Whitespace counts as non-empty. Never returns null."""
    return coalesce(octet_length(text) > 0, lit(False))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; `trim` alone would leave tabs and line breaks."""
    return btrim(text, lit(ASCII_WHITESPACE))


def excerpt(text: Column | str, length: int) -> Column:
    """Return the first `length` characters, or '' for null."""
    return substring(null_to_empty(text), 1, length)


def first_matching_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Return the first entry of `keywords` found in the text (case-insensitive) in its listed casing, or null."""
    lower_text = lower(text)
    return coalesce(
        *[when(lower_text.contains(keyword.lower()), keyword) for keyword in keywords]
    )


def to_contains_pattern(pattern: Column) -> Column:
    """Build a LIKE pattern for a substring match, escaping backslashes so that they match literally."""
    return concat(lit("%"), replace(pattern, lit("\\"), lit("\\\\")), lit("%"))


def contains_pattern(text: Column, pattern: Column) -> Column:
    """Check for a case-insensitive substring match. Supports the LIKE wildcards % and _, with no escape character."""
    text, pattern = lower(text), lower(pattern)
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    # LIKE compiles a regex per row when the pattern is a column, so only use it for patterns with wildcards.
    return when(has_wildcard, like(text, to_contains_pattern(pattern))).otherwise(
        text.contains(pattern)
    )
