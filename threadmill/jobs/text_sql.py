"""DuckDB SQL for the text jobs."""

from threadmill.jobs.tags_sql import QUESTION_TAGS

_DOCUMENTS = "(FROM posts WHERE post_type_id = 1 AND body IS NOT NULL)"


def _build_raw_tokens_sql(min_length: int) -> str:
    token_pattern = rf"[\p{{L}}\p{{N}}_]{{{min_length},}}\n?"
    return f"list_filter(string_split(body, ' '), lambda piece: regexp_full_match(piece, '{token_pattern}'))"


def _build_normalized_tokens_sql(min_length: int) -> str:
    return f"list_transform({_build_raw_tokens_sql(min_length)}, lambda piece: lower(rtrim(piece, chr(10))))"


_TERMS = f"(SELECT post_id, unnest({_build_normalized_tokens_sql(2)}) AS term FROM {_DOCUMENTS})"

CLEAN_BODIES = f"""
SELECT post_id, coalesce(array_to_string({_build_raw_tokens_sql(1)}, ' '), '') AS clean_body, len({_build_raw_tokens_sql(1)}) AS word_count
FROM {_DOCUMENTS}"""

TOKENIZE_BODIES = f"""
SELECT post_id, generate_subscripts(words, 1)::INT - 1 AS position, unnest(words) AS word
FROM (SELECT post_id, {_build_normalized_tokens_sql(1)} AS words FROM {_DOCUMENTS})"""

BODY_VOCABULARY = f"""
SELECT term, doc_freq, total_count, ln((1 + n) / (1 + doc_freq)) + 1 AS idf
FROM (SELECT term, count(DISTINCT post_id) AS doc_freq, count(*) AS total_count,
             (SELECT count(*) FROM {_DOCUMENTS}) AS n
      FROM {_TERMS} GROUP BY term)
WHERE 100 * doc_freq BETWEEN n AND 98 * n"""

TFIDF_WEIGHTS = f"""
SELECT post_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight
FROM (SELECT post_id, term, count(*) AS term_count, count(*) * any_value(idf) AS raw
      FROM {_TERMS} JOIN ({BODY_VOCABULARY}) USING (term) GROUP BY 1, 2)"""

BAG_OF_WORDS = f"SELECT post_id, term, term_count FROM ({TFIDF_WEIGHTS})"

SIMILAR_QUESTIONS = f"""
WITH weights AS MATERIALIZED ({TFIDF_WEIGHTS}),
chosen AS (
    SELECT post_id FROM posts SEMI JOIN weights USING (post_id) ORDER BY coalesce(view_count, 0) DESC, post_id LIMIT 1),
scored AS (
    SELECT q.post_id AS query_id, d.post_id, sum(q.weight * d.weight) AS similarity
    FROM chosen JOIN weights q USING (post_id) JOIN weights d ON d.term = q.term AND d.post_id <> q.post_id
    GROUP BY 1, 2)
SELECT *, row_number() OVER (ORDER BY round(similarity, 9) DESC, post_id)::INT AS rank FROM scored QUALIFY rank <= 25"""

TAG_KEYWORDS = f"""
WITH tagged AS (SELECT post_id, tag, count(*) OVER (PARTITION BY tag) AS n FROM {QUESTION_TAGS} WHERE body IS NOT NULL),
worded AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS m FROM (SELECT DISTINCT post_id, word FROM ({TOKENIZE_BODIES}))),
pairs AS (
    SELECT tag, word, count(*) AS shared, count(*) / (n + m - count(*)) AS overlap
    FROM tagged JOIN worded USING (post_id) GROUP BY tag, word, n, m)
SELECT *, row_number() OVER (PARTITION BY tag ORDER BY overlap DESC, word)::INT AS rank FROM pairs QUALIFY rank <= 10"""

APPROX_FREQUENT_TERMS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS approx_count,
       (sum(count(*)) OVER ())::BIGINT AS total_words
FROM (SELECT unnest({_build_normalized_tokens_sql(1)}) AS word FROM posts) GROUP BY word QUALIFY rank <= 100"""
