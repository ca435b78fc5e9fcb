"""Cleaning, validation and pattern matching for manually entered text. "Space" always means U+0020."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    rtrim,
    substr,
    trim,
    upper,
    when,
)

from rollbook.functions import ColumnLike, as_column

_PATTERN_TOKEN = re.compile(r"\[(\^?)([^\]]+)\]|.", re.DOTALL)
_WILDCARDS = {"%": ".*", "_": "."}


def normalise_lower(text: ColumnLike) -> Column:
    """Trim spaces and convert to lower case. Returns null if the result is empty."""
    return lower(nullif(trim(text), lit("")))


def normalise_upper(text: ColumnLike) -> Column:
    """Trim spaces and convert to upper case. Returns null if the result is empty."""
    return upper(nullif(trim(text), lit("")))


def is_blank(text: ColumnLike) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return as_column(text).isNull() | (trim(text) == "")


def strip_prefix(text: ColumnLike, length: int) -> Column:
    """Trim trailing spaces, then remove the first ``length`` characters."""
    return substr(rtrim(text), lit(length + 1))


def concat_ws_strict(separator: str, first: ColumnLike, *others: ColumnLike) -> Column:
    """Concatenate values as strings with ``separator``. Unlike ``concat_ws``, returns null if any value is null."""
    parts = [as_column(first).cast("string")]
    for other in others:
        parts += [lit(separator), as_column(other).cast("string")]
    return concat(*parts)


def flag_label(condition: Column, true_label: str, false_label: str) -> Column:
    """Return ``true_label`` if the condition is true, or ``false_label`` if it is false or null."""
    return when(condition, true_label).otherwise(false_label)


def matches_pattern(text: ColumnLike, pattern: str) -> Column:
    """Match a ``LIKE`` pattern with character classes, which Spark's built-in ``LIKE`` does not support.

    ``%`` matches any sequence of characters, ``_`` one character, ``[0-9]`` one character in a range and ``[^0-9]``
    one outside it. All other characters, including backslashes, match literally.
    """
    return as_column(text).rlike(
        rf"(?s)\A{_PATTERN_TOKEN.sub(_token_to_regex, pattern)}\z"
    )


def _token_to_regex(piece: re.Match) -> str:
    negation, char_class = piece.groups()
    if char_class is None:
        return _WILDCARDS.get(piece[0]) or re.escape(piece[0])
    return f"[{negation}{'-'.join(re.escape(part) for part in char_class.split('-'))}]"
