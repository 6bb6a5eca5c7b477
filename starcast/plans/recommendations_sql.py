"""DuckDB SQL reference queries for ``plans.recommendations``."""

from starcast.plans.collaborative_sql import cf_sql
from starcast.plans.ratings_sql import DEDUPE_RATINGS, LABELLED_RATINGS
from starcast.plans.similarity_sql import SIMILAR_BUSINESSES

CANDIDATES = f"""
WITH history AS ({DEDUPE_RATINGS}),
votes AS (
    SELECT user_id, similar_id AS business_id, count(*) AS support,
           sum(similarity * stars) / sum(similarity) AS weighted
    FROM history JOIN ({SIMILAR_BUSINESSES}) USING (business_id)
    GROUP BY user_id, similar_id),
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM ({LABELLED_RATINGS}) GROUP BY ALL),
business_means AS (SELECT business_id, avg(stars) AS business_mean FROM ({LABELLED_RATINGS}) GROUP BY ALL)
SELECT user_id, business_id, support, {cf_sql()} AS cf
FROM votes ANTI JOIN history USING (user_id, business_id)
JOIN user_means USING (user_id) JOIN business_means USING (business_id)
"""

CF_RECOMMENDATIONS = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(cf, 9) DESC, business_id)::INT AS place,
       business_id, support, cf
FROM ({CANDIDATES}) QUALIFY place <= 10
"""

COLD_USER_RECOMMENDATIONS = f"""
SELECT state,
       row_number() OVER (PARTITION BY state
                          ORDER BY round(mean_stars, 9) DESC, n DESC, business_id)::INT AS place,
       business_id, n, mean_stars
FROM (SELECT business_id, count(*) AS n, avg(stars) AS mean_stars FROM ({LABELLED_RATINGS}) GROUP BY ALL)
JOIN businesses USING (business_id)
WHERE n >= 5 AND is_open = 1 AND state IS NOT NULL
QUALIFY place <= 10
"""

NEW_BUSINESSES_NEARBY = f"""
WITH places AS (
    SELECT business_id, is_open, radians(latitude) AS y, radians(longitude) AS x,
           business_id IN (SELECT business_id FROM ({LABELLED_RATINGS})) AS is_rated
    FROM businesses WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
distances AS (
    SELECT a.business_id, b.business_id AS new_id,
           round(2 * 6371 * asin(least(1, sqrt(
               sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2
           ))), 6) AS km
    FROM places a JOIN places b ON a.is_rated AND NOT b.is_rated AND b.is_open = 1)
SELECT user_id, new_id AS business_id, min(km) AS distance_km
FROM ({LABELLED_RATINGS}) JOIN distances USING (business_id)
WHERE km <= 2
GROUP BY user_id, new_id
"""
