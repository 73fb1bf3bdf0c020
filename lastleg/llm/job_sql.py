"""DuckDB reference queries for some of the jobs, not designed to scale. Tests compare job output against them."""

# Split each text into words. Rows are numbered because doc_id may not be unique.
_WORDS_SQL = r"""
SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
"""

EXACT_GROUPS_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY normal) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(normal) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal FROM documents)
WINDOW ranked AS (PARTITION BY normal ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS MATERIALIZED ({_WORDS_SQL}),
positions AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM positions WINDOW ahead AS (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (
    SELECT row, word, position, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row ORDER BY position ROWS 34 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row)
GROUP BY row, doc_id
"""

# Ground truth for measuring recall, since the job is approximate and may miss a few neighbours.
EXACT_NEIGHBOURS_SQL = """
SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings c ON q.vec_id != c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, c.vec_id) <= 5
"""

# Covers the language-model job's columns that do not depend on the Kneser-Ney model. DuckDB has no CRC-32, so the
# caller must provide a folds (doc_id, held_out) table.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS MATERIALIZED (
    SELECT row, doc_id, held_out,
        translate(unnest(list_append(words, '')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM ({_WORDS_SQL}) JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row, doc_id, held_out
"""
