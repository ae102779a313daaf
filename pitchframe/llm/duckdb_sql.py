"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BACKOFF_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^ \t-\r]+') AS words FROM documents
), ngrams AS (
    SELECT doc_id, place, n, array_to_string(words[place - n + 1 : place], ' ') AS ngram
    FROM (SELECT doc_id, words, generate_subscripts(words, 1) AS place FROM texts), (VALUES (1), (2), (3)) lengths(n)
    WHERE n <= place
), counted AS (
    SELECT doc_id, place, n, count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS seen
    FROM ngrams
), places AS (
    SELECT doc_id, place, max(seen) FILTER (n = 1) AS ones, max(seen) FILTER (n = 2) AS twos,
           max(seen) FILTER (n = 3) AS threes
    FROM counted GROUP BY doc_id, place
), scored AS (
    SELECT doc_id, ones,
           CASE WHEN threes > 0 THEN threes / lag(twos) OVER in_order
                WHEN twos > 0 THEN pow(0.4::DOUBLE, least(place, 3) - 2) * twos / lag(ones) OVER in_order
                ELSE pow(0.4::DOUBLE, least(place, 3) - 1) * (ones + 1)
                     / (count(*) OVER () - count(*) OVER (PARTITION BY doc_id) + 1) END AS score
    FROM places WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (ones = 0) AS n_unseen,
       coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
