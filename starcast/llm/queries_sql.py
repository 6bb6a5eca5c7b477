"""DuckDB reference SQL for the ``queries`` whose results can be expressed exactly in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[ \x09-\x0D]*[^ \x09-\x0D]+|[ \x09-\x0D]+') AS units,
           len(units) AS n,
           [('0x' || sha256('42:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT doc_id, content, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(units[1:a], ''), '') AS head,
           coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(units[b + 1:n], ''), '') AS tail,
           CASE WHEN n = 0 OR regexp_matches(content, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE content END) AS output_sha256,
       sha256(content) AS restored_sha256
FROM cut
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', '')
           || if(regexp_matches(content, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '') AS failed
    FROM texts
), fates AS (
    SELECT *, contains(failed, letter) AS fails,
           coalesce([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])][1], 6) AS gone_at
    FROM judged, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (gone_at > step) AS kept,
           count(*) FILTER (gone_at = step) AS removed,
           count(*) FILTER (gone_at < step AND fails) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (gone_at = step AND good) AS good_lost,
           count(*) FILTER (gone_at = step AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""
