"""DuckDB SQL equivalents of the queries in ``plans.similarity``."""

from starcast.plans.ratings_sql import DEDUPE_RATINGS, LABELLED_RATINGS

# Expects a relation ``cells`` with one rating per user and business.
SIMILARITY_OF_CELLS = """
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
       CASE WHEN min(a.stars) = max(a.stars) OR min(b.stars) = max(b.stars) THEN 1
            WHEN abs(corr(a.stars, b.stars)) <= 1e-9 THEN 0
            ELSE greatest(-1, least(1, corr(a.stars, b.stars))) END::DOUBLE AS similarity
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id
"""

ITEM_SIMILARITY = f"WITH cells AS ({DEDUPE_RATINGS}) {SIMILARITY_OF_CELLS}"

ITEM_SIMILARITY_GLOBAL = f"""
WITH means AS (SELECT business_id, avg(stars) AS mean FROM ({LABELLED_RATINGS}) GROUP BY business_id),
cells AS (
    SELECT user_id, business_id, stars - mean AS d
    FROM ({DEDUPE_RATINGS}) JOIN means USING (business_id)),
pairs AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
           sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0) AS cosine
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY a.business_id, b.business_id)
SELECT business_a, business_b, co_raters,
       CASE WHEN cosine IS NULL THEN 1 WHEN abs(cosine) <= 1e-9 THEN 0
            ELSE greatest(-1, least(1, cosine)) END::DOUBLE AS similarity
FROM pairs
"""

_SIMILARITY_EDGES = f"""
WITH trusted AS (FROM ({ITEM_SIMILARITY}) WHERE co_raters >= 3 AND round(similarity, 9) > 0.2)
SELECT business_a AS business_id, business_b AS similar_id, co_raters, similarity FROM trusted
UNION ALL
SELECT business_b, business_a, co_raters, similarity FROM trusted
"""

SIMILAR_BUSINESSES = f"""
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
                          ORDER BY round(similarity, 9) DESC, co_raters DESC, similar_id)::INT
           AS place,
       similar_id, co_raters, similarity
FROM ({_SIMILARITY_EDGES})
QUALIFY place <= 10
"""

BUSINESS_WALK_RANK = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT business_id, similar_id,
           similarity / sum(similarity) OVER (PARTITION BY business_id) AS share
    FROM ({SIMILAR_BUSINESSES})),
nodes AS MATERIALIZED (SELECT business_id, count(*) OVER () AS n FROM links GROUP BY business_id),
walk(step, business_id, score) AS (
    SELECT 0, business_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, business_id, sum(amount)
    FROM (SELECT step, business_id, 0.15::DOUBLE / n AS amount
          FROM walk JOIN nodes USING (business_id)
          UNION ALL
          SELECT step, similar_id, 0.85 * score * share FROM walk JOIN links USING (business_id))
    WHERE step < 20
    GROUP BY step, business_id)
SELECT business_id, (SELECT count(*) FROM links WHERE similar_id = walk.business_id) AS in_links,
       score
FROM walk WHERE step = 20
"""

SHARED_AUDIENCES = f"""
WITH cells AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY business_id) AS audience
    FROM ({DEDUPE_RATINGS}) QUALIFY audience >= 5)
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
       count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id, a.audience, b.audience
HAVING overlap >= 0.5
"""
