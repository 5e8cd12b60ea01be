"""Word tokenization and line formatting for text file output."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, regexp_extract_all

from facetide.functions.times import format_utc_micros

# A word is a maximal run of ASCII letters and straight apostrophes. Words are case-sensitive.
WORD_PATTERN = "[A-Za-z']+"


def words(text: Column) -> Column:
    """Tokenize text into an array of words, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def format_word_count(word: Column, count: Column) -> Column:
    """Format a word and its count, e.g. ``velo: 1204``."""
    return concat(word, lit(": "), count.cast("string"))


def format_window_total(
    count: Column, window_start: Column, window_end: Column
) -> Column:
    """Format a window's total count and its UTC bounds with microsecond precision."""
    template = "count = %s; window_start = %s; window_end = %s"
    return format_string(
        template, count, format_utc_micros(window_start), format_utc_micros(window_end)
    )
