"""Column expressions for From/To headers and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    split,
    substr,
    substring,
    substring_index,
    upper,
    when,
)

from postroom.functions.text import (
    first_matching_keyword,
    null_to_empty,
    empty_to_null,
    strip_whitespace,
)

# The first pattern matches an address anywhere in a header; the second requires the entire header to be one address.
ADDRESS_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+"
FULL_ADDRESS_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Organisations that are recognised anywhere in a domain, in order of precedence.
KNOWN_ORGANISATIONS = ("LinkedIn", "Google", "Amazon")


def extract_bare_address(header: Column | str) -> Column:
    """Extract the text between the first < and the first > if they occur in that order, else the whole header.

    Strips surrounding whitespace and returns '' for null.
    """
    header = null_to_empty(header)
    open_pos = instr(header, "<")
    close_pos = instr(header, ">")
    address = header.substr(open_pos + 1, close_pos - open_pos - 1)
    return strip_whitespace(
        when((open_pos > 0) & (close_pos > open_pos), address).otherwise(header)
    )


def extract_bracketed_address(header: Column | str) -> Column:
    """Extract the untrimmed text in the first non-empty, innermost <...>, else the stripped header; '' for null."""
    return coalesce(
        empty_to_null(regexp_extract(header, "<([^<>]+)>", 1)),
        strip_whitespace(null_to_empty(header)),
    )


def extract_first_address(header: Column | str) -> Column:
    """Extract the first address in the header, lower-cased, or null if there is none."""
    return lower(regexp_substr(header, lit(ADDRESS_PATTERN)))


def is_valid_address(header: Column) -> Column:
    """Check whether the entire untrimmed header has the form local@domain.tld."""
    return header.rlike(FULL_ADDRESS_PATTERN)


def extract_domain(address: Column | str) -> Column:
    """Extract the domain (the second @-delimited field) without normalizing it, or null if there is no @."""
    return get(split(address, "@", 3), 1)


def organisation_name(address: Column) -> Column:
    """Return a display name: a known organisation, else the capitalised first domain label, else the address."""
    domain = extract_domain(address)
    label = substring_index(domain, ".", 1)
    capitalised = concat(upper(substring(label, 1, 1)), substr(label, lit(2)))
    return coalesce(
        first_matching_keyword(domain, KNOWN_ORGANISATIONS), capitalised, address
    )


def format_sender(sender: Column) -> Column:
    """Format a bare address as `local <address>`. Null becomes 'Unknown'; other values are unchanged."""
    formatted = concat(substring_index(sender, "@", 1), lit(" <"), sender, lit(">"))
    is_bare = sender.contains("@") & ~sender.contains("<")
    return coalesce(when(is_bare, formatted), sender, lit("Unknown"))
