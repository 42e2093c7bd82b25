"""Classifier features, represented as arrays of terms."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

from postroom.functions.arrays import null_to_empty_array
from postroom.functions.text import null_to_empty


def unigrams(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of letters."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"\p{L}+"), 0)


def unigrams_and_bigrams(text: Column | str) -> Column:
    """Return the text's `unigrams` followed by its bigrams."""
    bigrams = regexp_extract_all(
        array_join(unigrams(text), " "), lit(r"(?=(\S+ \S+))\S+"), 1
    )
    return concat(unigrams(text), bigrams)


def prefix_term(prefix: str, term: Column) -> Column:
    """Prefix a term so that the same text in different fields yields distinct features."""
    return concat(lit(f"{prefix}:"), null_to_empty(term))


def mail_terms() -> Column:
    """Return an email's sender address and domain, plus the unigrams of its sender, subject and full body."""
    return concat(
        array(
            prefix_term("address", lower("sender")),
            prefix_term("domain", lower("sender_domain")),
        ),
        transform(unigrams("sender"), lambda word: prefix_term("sender", word)),
        transform(unigrams("subject"), lambda word: prefix_term("subject", word)),
        unigrams("body"),
    )


def vector_terms(vector_col: str) -> Column:
    """Encode the index and sign of each large-magnitude component of an approximately unit-norm vector as a term."""

    def to_term(value: Column, index: Column) -> Column:
        return when(
            value * value * size(vector_col) > 2,
            concat_ws(":", lit(vector_col), index, value > 0),
        )

    return null_to_empty_array(array_compact(transform(vector_col, to_term)))
