"""Column expressions for building basket tokens and for formatting and parsing itemsets.

A ``categories`` column is an ``array<struct<leaf, parent>>`` sorted by leaf. Every array returned here
is deduplicated and sorted by code point, as the counting operators require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

# Prefixes that distinguish order attributes from category names in the output files.
TAG_PREFIXES = {"payment": "支付方式_", "status": "STATUS_"}
# Delimiter between the items of an itemset in the output files.
SEPARATOR = ", "

_QUOTED = "(?:'[^']*+'|\"[^\"]*+\")"
_SET_LITERAL = rf"\Afrozenset\(\{{{_QUOTED}(?:, {_QUOTED})*+\}}\)\z"


def as_set(*arrays: Column | str) -> Column:
    """Concatenate, deduplicate and sort the arrays."""
    return sort_array(array_distinct(concat(*arrays)))


def leaf_token(parent: Column | str, leaf: Column | str) -> Column:
    """Build a ``<parent>_<leaf>`` token, so a leaf cannot collide with a parent of the same name."""
    return concat(parent, lit("_"), leaf)


def tag_token(attribute: str) -> Column:
    """Build the prefixed token for the ``payment`` or ``status`` column, preserving nulls."""
    return concat(lit(TAG_PREFIXES[attribute]), col(attribute))


def parents(categories: str = "categories") -> Column:
    """Return the distinct parent categories in a basket."""
    return as_set(f"{categories}.parent")


def leaf_tokens(categories: str = "categories") -> Column:
    """Return a ``<parent>_<leaf>`` token for each leaf category in a basket."""
    return as_set(
        transform(
            categories,
            lambda category: leaf_token(category["parent"], category["leaf"]),
        )
    )


def category_tokens(categories: str = "categories") -> Column:
    """Return the ``<parent>`` and ``<parent>_<leaf>`` tokens for each leaf category in a basket."""
    return as_set(f"{categories}.parent", leaf_tokens(categories))


def tagged_leaves(*attributes: str, categories: str = "categories") -> Column:
    """Return a basket's unprefixed leaf names plus a token for each given attribute that is not null."""
    leaves = col(f"{categories}.leaf")
    if not attributes:
        return leaves
    return as_set(leaves, array_compact(array(*map(tag_token, attributes))))


def typed_tokens(*attributes: str, categories: str = "categories") -> Column:
    """Return the ``tagged_leaves`` tokens prefixed by type, so leaf names cannot collide with attributes."""
    leaves = transform(f"{categories}.leaf", lambda leaf: concat(lit("leaf:"), leaf))
    tags = (
        concat(lit(f"{attribute}:"), tag_token(attribute)) for attribute in attributes
    )
    return as_set(leaves, array_compact(array(*tags)))


def has_kind(items: Column | str, token_type: str) -> Column:
    """Check whether a ``typed_tokens`` array contains the given type: ``leaf``, ``payment`` or ``status``."""
    return exists(items, lambda token: token.startswith(f"{token_type}:"))


def strip_token_types(items: Column | str) -> Column:
    """Remove the type prefixes from a ``typed_tokens`` array."""
    return sort_array(
        transform(items, lambda token: regexp_replace(token, "^[a-z]+:", ""))
    )


def format_itemset(items: Column | str) -> Column:
    """Format a sorted array as a delimited string for the output files."""
    return array_join(items, SEPARATOR)


def parse_itemset(text: Column) -> Column:
    """Parse an itemset formatted as ``a, b`` or ``frozenset({'a', "b"})`` into an array.

    Return null for null input, a malformed set literal or an empty item. Whitespace is not trimmed.
    """
    quoted = regexp_extract_all(text, lit(_QUOTED), 0)
    unquoted = transform(quoted, lambda item: item.substr(lit(2), length(item) - 2))
    items = when(~text.startswith("frozenset("), split(text, SEPARATOR)).when(
        text.rlike(_SET_LITERAL), unquoted
    )
    # Wrap the items in an array so they are parsed only once, even though they are both validated and returned.
    return get(F.filter(array(as_set(items)), lambda parsed: parsed[0] != ""), 0)
