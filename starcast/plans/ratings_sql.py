"""DuckDB SQL reference queries for ``plans.ratings``."""

LABELLED_RATINGS = "SELECT * FROM train_ratings WHERE stars IS NOT NULL"

DEDUPE_RATINGS = f"""
SELECT user_id, business_id, max(stars) AS stars, min(stars) AS least_stars, count(*) AS n_rows
FROM ({LABELLED_RATINGS})
GROUP BY user_id, business_id
"""

MEAN_RATINGS = f"""
SELECT 'user' AS side, user_id AS entity_id, count(*) AS n, avg(stars) AS mean_stars
FROM ({LABELLED_RATINGS}) GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*), avg(stars)
FROM ({LABELLED_RATINGS}) GROUP BY business_id
"""

USER_RATING_LISTS = f"""
SELECT user_id, count(*) AS n,
       list(business_id ORDER BY business_id, stars) AS business_ids,
       list(stars ORDER BY business_id, stars) AS stars_list
FROM ({LABELLED_RATINGS})
GROUP BY user_id
"""

BUSINESS_RATING_LISTS = f"""
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY user_id, stars) AS list_pos,
       user_id, stars
FROM ({LABELLED_RATINGS})
"""

MATRIX_ENTRIES = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY business_id, stars) AS list_pos,
       business_id, stars,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY business_id) - 1 AS business_index
FROM ({LABELLED_RATINGS})
"""

_SIZES = f"""
SELECT 'user' AS side, user_id AS entity_id, count(*) AS size
FROM ({DEDUPE_RATINGS}) GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*) FROM ({DEDUPE_RATINGS}) GROUP BY business_id
"""

RATING_MATRIX_PROFILE = f"""
SELECT side, pow(2, floor(log2(size)))::BIGINT AS band, count(*) AS n_entities,
       sum(size)::BIGINT AS n_ratings, max(size) AS largest
FROM ({_SIZES})
GROUP BY side, band
"""

_BIAS_ITERATIONS = ",".join(
    f"""
    businesses_{i} AS MATERIALIZED (
        SELECT business_id, count(*) AS n, sum(residual - shift) / (count(*) + 5) AS shift
        FROM residuals JOIN users_{i - 1} USING (user_id) GROUP BY business_id),
    users_{i} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(residual - shift) / (count(*) + 5) AS shift
        FROM residuals JOIN businesses_{i} USING (business_id) GROUP BY user_id)"""
    for i in range(1, 11)
)

BIAS_BASELINE = f"""
WITH overall AS (SELECT avg(stars) FROM train_ratings),
residuals AS (SELECT user_id, business_id, stars - (FROM overall) AS residual FROM ({LABELLED_RATINGS})),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM residuals),
{_BIAS_ITERATIONS}
SELECT 'user' AS side, user_id AS entity_id, n, (FROM overall) + shift AS adjusted_stars
FROM users_10
UNION ALL
SELECT 'business', business_id, n, (FROM overall) + shift FROM businesses_10
"""
