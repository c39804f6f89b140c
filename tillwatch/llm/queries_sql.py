"""DuckDB equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key_col: str, words_expr: str, ngram_size: int) -> str:
    """Build a query that returns one row per word.

    ``place`` is the word's zero-based position, and ``run`` is the n-gram of up to ``ngram_size``
    words starting there.
    """
    return f"""
    SELECT {key_col}, word, place, string_agg(word, ' ') OVER ahead AS run,
           count(*) OVER ahead = {ngram_size} AS is_whole
    FROM (SELECT {key_col}, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM (SELECT {key_col}, {words_expr} AS words FROM {table}))
    WINDOW ahead AS (PARTITION BY {key_col} ORDER BY place
                     ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)"""


BENCHMARK_LEAKS = f"""
WITH wanted AS (
    SELECT item_id, run, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM (SELECT DISTINCT item_id, run
          FROM ({_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS, 5)}) WHERE is_whole))
SELECT doc_id, item_id, item_shingles, count(DISTINCT run) AS shared_shingles,
       shared_shingles / item_shingles AS containment
FROM ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_WORDS, 5)}) JOIN wanted USING (run)
GROUP BY doc_id, item_id, item_shingles
HAVING containment >= 0.8
"""

REPEATED_PASSAGES = f"""
WITH judged AS (
    SELECT doc_id, word, place, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM ({_ngrams_sql("documents", "doc_id", _WORDS, 50)})),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TEXT_STATISTICS = rf"""
WITH judged AS (
    SELECT doc_id, word, place, is_whole AND count(*) OVER (PARTITION BY doc_id, run) > 1 AS repeats
    FROM ({_ngrams_sql("documents", "doc_id", _WORDS, 3)})),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS again
    FROM judged),
by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (again) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id),
by_text AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM by_word JOIN by_text USING (doc_id)
"""

LICENSE_PHRASES = f"""
WITH places AS (
    SELECT doc_id, word, place,
           CASE WHEN run = 'under the mit license' THEN 'mit'
                WHEN run = 'apache license version 2' THEN 'apache-2'
                WHEN starts_with(run || ' ', 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_WORDS, 4)}))
SELECT doc_id, count(word) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word,
       max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
