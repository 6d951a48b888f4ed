"""Search and ranking reports on word counts."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.operators.frequent import find_frequent_values
from visitcast.operators.words import (
    run_word_searches,
    find_exact_word_matches,
    top_words_per_corpus,
    sum_counts_by_matching_word,
)
from visitcast.sources.tables import read_table


def word_substring_counts(
    spark: SparkSession, data_dir: str, text: str = "raisin"
) -> DataFrame:
    """Sum the occurrences of each word that contains the substring ``text``."""
    return sum_counts_by_matching_word(read_table(spark, data_dir, "word_counts"), text)


def word_exact_lookup(
    spark: SparkSession, data_dir: str, word: str = "huzzah"
) -> DataFrame:
    """Return all rows that exactly match ``word``, or an empty DataFrame if no corpus contains it."""
    return find_exact_word_matches(read_table(spark, data_dir, "word_counts"), word)


def word_batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching rows, distinct words and total occurrences for each search in ``word_searches``."""
    return run_word_searches(
        read_table(spark, data_dir, "word_counts"),
        read_table(spark, data_dir, "word_searches"),
    )


def top_words_by_corpus(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per corpus, with the corpus's share of each word's total occurrences."""
    return top_words_per_corpus(read_table(spark, data_dir, "word_counts"), k)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find words that reach ``share`` of all occurrences, estimating counts to within a tenth of that share."""
    frequent_df = find_frequent_values(
        read_table(spark, data_dir, "word_counts"),
        "word",
        "word_count",
        share,
        share / 10,
    )
    return frequent_df.toDF("word", "estimated_total", "all_uses")
