"""Search and ranking over a ``(word, word_count, corpus)`` table. Strings are compared by code point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    try_divide,
)

from visitcast.operators.joins import SideTable, skewed_join
from visitcast.operators.ranking import top_rows_per_group
from visitcast.workspace import checkpoint_dataframe

_PREFIX_BYTES = 3
_SEARCH_KEY = ("match_kind", "term")
_RESULT_COLUMNS = ("matched_rows", "matched_words", "total")


def sum_counts_by_matching_word(word_counts: DataFrame, substring: str) -> DataFrame:
    """Return the total ``count`` of each word that contains ``substring``."""
    return (
        word_counts.filter(col("word").contains(substring))
        .groupBy("word")
        .agg(F.sum("word_count").alias("count"))
    )


def find_exact_word_matches(word_counts: DataFrame, word: str) -> DataFrame:
    """Return the ``word`` column of every row that matches exactly, keeping duplicates."""
    return word_counts.filter(col("word") == word).select("word")


def run_word_searches(word_counts: DataFrame, searches: DataFrame) -> DataFrame:
    """Run a batch of ``(search_id, match_kind, term)`` searches with a single scan of the word counts.

    Rows are pre-aggregated by word, and both match kinds use equi-joins to avoid a cross join.
    """
    # Matching on UTF-8 bytes is equivalent to matching on code points and allows constant-time slicing at any offset.
    searches_df = searches.select("search_id", "match_kind", col("term").cast("binary"))
    terms = SideTable.of(
        searches_df.filter("term IS NOT NULL").select(*_SEARCH_KEY).distinct()
    )
    words_df = (
        word_counts.filter("word IS NOT NULL")
        .groupBy(col("word").cast("binary").alias("word"))
        .agg(count("*").alias("word_rows"), F.sum("word_count").alias("word_total"))
    )
    exact_matches_df = terms.where_equal("match_kind", "exact").join_to(
        words_df.withColumn("term", col("word")), ["term"]
    )
    substring_matches_df = _join_on_substring(
        words_df, terms.where_equal("match_kind", "contains")
    )
    results_df = (
        exact_matches_df.unionByName(substring_matches_df)
        .groupBy(*_SEARCH_KEY)
        .agg(
            F.sum("word_rows").alias("matched_rows"),
            count("*").alias("matched_words"),
            F.sum("word_total").alias("total"),
        )
    )
    return (
        searches_df.join(results_df, list(_SEARCH_KEY), "left")
        .select("search_id", *_RESULT_COLUMNS)
        .fillna(0, _RESULT_COLUMNS)
    )


def _join_on_substring(words_df: DataFrame, terms: SideTable) -> DataFrame:
    """Join each word to every term it contains, returning one row per pair.

    The bytes at each position of a word are looked up in an index of term prefixes, which gives the
    candidate term lengths. Only substrings of those lengths are extracted and joined to the terms.
    """
    prefix = F.substring("term", 1, _PREFIX_BYTES).alias("opening")
    prefix_index = SideTable.of(
        terms.frame.groupBy(prefix).agg(collect_set(length("term")).alias("lengths"))
    )
    prefix_lengths = prefix_index.frame.agg(collect_set(length("opening"))).first()[0]
    positions_df = (
        words_df.withColumn("width", explode(lit(prefix_lengths).cast("array<int>")))
        .filter("width <= length(word)")
        .selectExpr(
            "*",
            "explode(sequence(1, IF(width = 0, 1, length(word) - width + 1))) AS start",
        )
        .withColumn("opening", expr("substring(word, start, width)"))
    )
    substrings_df = (
        prefix_index.join_to(positions_df, ["opening"])
        .withColumn("length", explode("lengths"))
        .selectExpr(*words_df.columns, "substring(word, start, length) AS term")
    )
    # A term can occur more than once in a word. A word's rows are still co-located, so deduplicating needs no shuffle.
    return terms.join_to(substrings_df, ["term"]).distinct()


def top_words_per_corpus(word_counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words per corpus, with that corpus's share of each word's overall count."""
    valid_df = word_counts.filter(
        "word IS NOT NULL AND word_count IS NOT NULL AND corpus IS NOT NULL"
    )
    corpus_totals_df = valid_df.groupBy("corpus", "word").agg(
        F.sum("word_count").alias("total")
    )
    top_words_df = checkpoint_dataframe(
        top_rows_per_group(
            corpus_totals_df, ["corpus"], [desc("total"), asc("word")], k
        )
    )
    overall_totals_df = valid_df.groupBy("word").agg(
        F.sum("word_count").alias("overall")
    )
    # The join key is skewed because the same few words rank highest in nearly every corpus.
    return skewed_join(top_words_df, overall_totals_df, "word").select(
        "corpus",
        "place",
        "word",
        "total",
        try_divide("total", "overall").alias("share_of_word"),
    )
