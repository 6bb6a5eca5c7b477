"""DuckDB SQL reference queries for ``plans.refresh``, each written as a full recompute."""

from starcast.plans.features_sql import PROFILE_COLUMNS
from starcast.plans.ingest_sql import (
    ACCEPTED_RATINGS,
    DELIVERED_BUSINESSES,
    NEWEST_JSON_LINES,
)
from starcast.plans.ratings_sql import DEDUPE_RATINGS
from starcast.plans.recommendations_sql import CF_RECOMMENDATIONS
from starcast.plans.similarity_sql import ITEM_SIMILARITY, SIMILARITY_OF_CELLS

MERGED_RATINGS = f"""
SELECT user_id, business_id, greatest(kept.stars, sent.stars) AS stars,
       CASE WHEN kept.stars IS NULL THEN 'inserted' WHEN sent.stars > kept.stars THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({DEDUPE_RATINGS}) kept
FULL JOIN (SELECT user_id, business_id, max(stars) AS stars FROM ({ACCEPTED_RATINGS}) GROUP BY ALL)
    sent USING (user_id, business_id)
"""

MERGED_USER_PROFILES = f"""
WITH sent AS (FROM ({NEWEST_JSON_LINES}) WHERE feed = 'user')
SELECT id AS user_id, (doc ->> 'review_count')::BIGINT AS review_count,
       (doc ->> 'useful')::BIGINT AS useful, (doc ->> 'average_stars')::DOUBLE AS average_stars,
       line_id, if(id IN (SELECT user_id FROM user_profiles), 'replaced', 'inserted') AS outcome
FROM sent
UNION ALL
SELECT *, NULL, 'kept' FROM user_profiles WHERE user_id NOT IN (SELECT id FROM sent)
"""

MERGED_BUSINESS_PROFILES = f"""
WITH sent AS ({DELIVERED_BUSINESSES})
SELECT {PROFILE_COLUMNS}, line_id
FROM (FROM sent UNION ALL BY NAME FROM businesses ANTI JOIN sent USING (business_id))
"""

TOUCHED_SIMILARITIES = f"""
WITH cells AS ({MERGED_RATINGS}),
touched AS ({SIMILARITY_OF_CELLS}
            HAVING bool_or(a.outcome <> 'unchanged' OR b.outcome <> 'unchanged'))
SELECT touched.*, coalesce(was.co_raters, 0) AS old_co_raters, was.similarity AS old_similarity
FROM touched LEFT JOIN ({ITEM_SIMILARITY}) was USING (business_a, business_b)
"""

_ALL_RATINGS = f"""(
FROM train_ratings UNION ALL SELECT user_id, business_id, stars FROM ({ACCEPTED_RATINGS}))"""

REFRESHED_RECOMMENDATIONS = CF_RECOMMENDATIONS.replace("train_ratings", _ALL_RATINGS)

RECOMMENDATION_OUTCOMES = f"""
WITH was AS ({CF_RECOMMENDATIONS}), now AS ({REFRESHED_RECOMMENDATIONS})
SELECT user_id, business_id,
       CASE WHEN was.place IS NULL THEN 'entered' WHEN now.place IS NULL THEN 'dropped'
            WHEN was.place = now.place THEN 'kept' ELSE 'moved' END AS outcome,
       was.place AS old_place, was.cf AS old_cf, now.place, now.cf
FROM was FULL JOIN now USING (user_id, business_id)
"""
