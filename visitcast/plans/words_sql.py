"""DuckDB SQL equivalents of the ``words`` reports."""

WORD_SUBSTRING_COUNTS = """
    SELECT word, sum(word_count)::BIGINT AS count FROM word_counts WHERE contains(word, 'raisin') GROUP BY word"""

WORD_EXACT_LOOKUP = "SELECT word FROM word_counts WHERE word = 'huzzah'"

WORD_BATCH_SEARCH = """
    SELECT search_id, count(word) AS matched_rows, count(DISTINCT word) AS matched_words,
           coalesce(sum(word_count), 0)::BIGINT AS total
    FROM word_searches LEFT JOIN word_counts
      ON (match_kind = 'exact' AND word = term) OR (match_kind = 'contains' AND contains(word, term))
    GROUP BY search_id"""

TOP_WORDS_BY_CORPUS = """
    SELECT corpus, (row_number() OVER (PARTITION BY corpus ORDER BY total DESC, word))::INT AS place, word, total,
           total / nullif(sum(total) OVER (PARTITION BY word), 0) AS share_of_word
    FROM (SELECT corpus, word, sum(word_count)::BIGINT AS total FROM word_counts
          WHERE word IS NOT NULL AND word_count IS NOT NULL AND corpus IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""
