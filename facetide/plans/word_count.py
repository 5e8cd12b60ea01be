"""Word count job for text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetide.functions.text import format_word_count
from facetide.operators.words import count_words
from facetide.sources.text import read_lines, write_lines


def count_words_in_files(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Count the words in UTF-8 text files and write ``word: count`` lines to a new folder. Returns the lines."""
    counts = read_lines(spark, texts).transform(count_words, "line")
    write_lines(counts.select(format_word_count(col("word"), col("count"))), output)
    return read_lines(spark, output)
