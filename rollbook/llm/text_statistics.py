"""Text statistics for quality filtering, computed per row with built-in functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.tables import WORD_PATTERN, split_words
from rollbook.operators.columns import compute_once

REPEAT_WINDOW = 5

# The regex character class matched by each count column.
CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_stops": "[.!?]",
}

# Features available to rules. All are independent of text length, so rules generalise to texts longer than any
# example. All are 0 for a text with no words.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, with ``bigint`` counts computed over the full text.

    - ``n_words``: the word count. ``word_chars``: the number of code points in those words.
    - ``n_lines``: the number of non-blank lines. ``n_dup_lines``: how many of those duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a repeated 5-gram, including its first occurrence.
    - One count for each of :data:`CHARACTER_CLASSES`.
    """
    text = col("text")
    words = col("_words")
    lines = col("_lines")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            _may_repeat(words), _count_covered_words(_repeated_windows(words))
        ).otherwise(0),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in CHARACTER_CLASSES.items()
        },
    }
    split_df = compute_once(df, _words=split_words(text), _lines=non_blank_lines)
    stats_df = compute_once(
        split_df, **{name: count.cast("long") for name, count in counts.items()}
    )
    return stats_df.drop("text", "_words", "_lines")


def _window_starts(words: Column) -> Column:
    return sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))


def _may_repeat(words: Column) -> Column:
    """Check for duplicate window hashes. Most texts have none and can skip the sort."""
    hashes = transform(
        _window_starts(words),
        lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW)),
    )
    has_duplicates = size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW
    return when(size(words) > REPEAT_WINDOW, has_duplicates).otherwise(False)


def _repeated_windows(words: Column) -> Column:
    """Return the ascending start positions of repeated windows. Sorting the windows makes duplicates adjacent."""

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(windows, index - 1)["words"], get(windows, index + 1)["words"]
            )

        return F.filter(windows, is_duplicate)["start"]

    # Pass the sorted array as a lambda argument so that it is evaluated once rather than once per element.
    sorted_windows = sort_array(transform(_window_starts(words), build_window))
    return sort_array(transform(array(sorted_windows), find_duplicate_starts)[0])


def _count_covered_words(starts: Column) -> Column:
    def add_window(acc: Column, start: Column) -> Column:
        newly_covered = least(start - acc["start"], lit(REPEAT_WINDOW))
        return struct(
            (acc["words"] + newly_covered).alias("words"), start.alias("start")
        )

    initial_value = struct(lit(0).alias("words"), lit(-REPEAT_WINDOW).alias("start"))
    return aggregate(starts, initial_value, add_window)["words"]
