"""Word counts over the text tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from facetide.operators.words import count_words, estimate_frequent_words, get_top_words
from facetide.sources.dataset import load_repartitioned


def composite_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same word count transform to the changelog and the documents, then union the results."""

    def count_corpus_words(corpus: str, table_name: str, text_col: str) -> DataFrame:
        counts_df = load_repartitioned(spark, data_dir, table_name).transform(
            count_words, text_col
        )
        return counts_df.select(lit(corpus).alias("corpus"), "*")

    return count_corpus_words("changelog", "changelog_lines", "line").union(
        count_corpus_words("documents", "documents", "text")
    )


CORPUS_WORD_COUNTS_SQL = """
SELECT corpus, word, count(*) AS count
FROM (SELECT corpus, unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word
    FROM (SELECT 'changelog' AS corpus, line AS text FROM changelog_lines
        UNION ALL SELECT 'documents', text FROM documents))
GROUP BY ALL
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each changelog file."""
    return get_top_words(
        load_repartitioned(spark, data_dir, "changelog_lines"), "line", by="file_name"
    )


TOP_WORDS_SQL = """
WITH counts AS (
    SELECT file_name, word, count(*) AS n
    FROM (SELECT file_name, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM changelog_lines) GROUP BY ALL)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word))::INT AS place, word, n AS count,
    n / sum(n) OVER (PARTITION BY file_name) AS share
FROM counts QUALIFY place <= 10
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words have a frequency of at least 0.2% in the documents, without a full word count."""
    return estimate_frequent_words(
        load_repartitioned(spark, data_dir, "documents"), "text"
    )
