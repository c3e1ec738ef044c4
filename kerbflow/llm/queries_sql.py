"""DuckDB reference queries for the results, or parts of results, determined solely by the data."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

EQUAL_TEXT_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS content FROM documents)
    WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            generate_series(1, greatest(len(words) - 4, 1)),
            lambda place: array_to_string(words[place : place + 4], ' '))) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n + b.n - common)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
           doc_id = min(reached) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

SOURCE_SIZES = f"""
    SELECT doc_id, len({_WORDS}) AS size,
           CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
    FROM documents
"""

ADD_ONE_UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' ')) AS token
        FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT CAST(sum(c) AS BIGINT) AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
