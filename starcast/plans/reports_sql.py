"""DuckDB SQL reference queries for ``plans.reports``, with exact versions of approximate ones."""

from starcast.functions.sentiment import EXPLORATORY_LEXICON, STANDARD_LEXICON
from starcast.operators.features import FEATURES
from starcast.plans.features_sql import (
    BUSINESS_PROFILE,
    CHECKIN_TOTALS,
    FEATURE_MATRIX,
    score_sql,
    tokens_sql,
)
from starcast.plans.ratings_sql import LABELLED_RATINGS

PROFILE_REPORT = f"""
SELECT 'useful' AS section, useful::VARCHAR AS label, count(*) AS n, NULL::DOUBLE AS figure
FROM user_profiles WHERE useful IS NOT NULL GROUP BY useful
UNION ALL
SELECT 'useful_summary', 'mean', count(useful), avg(useful) FROM user_profiles
UNION ALL
SELECT 'useful_summary', 'distinct_sum_per_user', count(useful),
       sum(DISTINCT useful) / count(useful)
FROM user_profiles
UNION ALL
SELECT 'noise', if(noise = 2.5, 0, noise::INT)::VARCHAR, count(*), NULL
FROM ({BUSINESS_PROFILE}) GROUP BY noise
UNION ALL
SELECT 'attire', attire::VARCHAR, count(*), avg(stars) FROM ({BUSINESS_PROFILE}) GROUP BY attire
"""

ACTIVITY_REPORT = f"""
SELECT business_id, coalesce(t.score, 0)::BIGINT AS tip_score,
       coalesce(p.score, 0)::BIGINT AS photo_score, coalesce(p.n, 0) AS photo_count,
       coalesce(c.total, 0) AS checkin_total
FROM (SELECT business_id, sum({score_sql("text", True, EXPLORATORY_LEXICON)}) AS score
      FROM tips GROUP BY business_id) t
FULL JOIN (SELECT business_id, sum({score_sql("caption", True, EXPLORATORY_LEXICON)}) AS score,
                  count(*) AS n
           FROM photos GROUP BY business_id) p USING (business_id)
FULL JOIN ({CHECKIN_TOTALS}) c USING (business_id)
"""

_UNKNOWN_BUSINESS = {
    "unknown_business": "count(*) FILTER (business_id NOT IN (SELECT business_id FROM businesses))"
}
_RATING_CHECKS = {
    "null_stars": "count(*) - count(stars)",
    "repeated_pair": "count(*) - count(DISTINCT (user_id, business_id))",
    "unknown_user": "count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles))",
    **_UNKNOWN_BUSINESS,
}
_IN_TRAINING = f"[user_id, business_id] IN (SELECT [user_id, business_id] FROM ({LABELLED_RATINGS}))"
_CHECKS = {
    "train_ratings": _RATING_CHECKS,
    "val_ratings": {
        **_RATING_CHECKS,
        "pair_in_training": f"count(*) FILTER ({_IN_TRAINING})",
    },
    "tips": _UNKNOWN_BUSINESS,
    "photos": {
        **_UNKNOWN_BUSINESS,
        "repeated_id": "count(*) - count(DISTINCT photo_id)",
    },
    "checkins": _UNKNOWN_BUSINESS,
}

INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS n_rows,
               {failure_count_sql} AS n_failed FROM {table}"""
    for table, checks in _CHECKS.items()
    for check, failure_count_sql in checks.items()
)

ATTRIBUTE_VALUES = """
SELECT attribute_name, attribute_value, count(*) AS n_businesses,
       count(*) / sum(count(*)) OVER (PARTITION BY attribute_name) AS share,
       avg(stars) AS mean_stars
FROM (SELECT unnest(map_keys(attributes)) AS attribute_name,
             unnest(map_values(attributes)) AS attribute_value, stars
      FROM businesses)
GROUP BY attribute_name, attribute_value
"""

_FROM_TIP_TOKENS = f"""
FROM (SELECT business_id, unnest({tokens_sql("text", True)}) AS token FROM tips) WHERE token <> ''
"""

WORD_REPORT = f"""
SELECT token,
       CASE WHEN token IN {STANDARD_LEXICON.positive} THEN 1
            WHEN token IN {STANDARD_LEXICON.negative} THEN -1 ELSE 0 END AS polarity,
       sum(uses)::BIGINT AS occurrences, count(*) AS n_businesses, avg(stars) AS mean_stars
FROM (SELECT token, business_id, count(*) AS uses {_FROM_TIP_TOKENS} GROUP BY ALL)
LEFT JOIN businesses USING (business_id)
GROUP BY token HAVING count(*) >= 5
"""

EXACT_WORD_COUNTS = f"SELECT token, count(*) AS n {_FROM_TIP_TOKENS} GROUP BY token"

EXACT_RATERS_BY_STATE = f"""
SELECT state, count(*) AS n_ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT business_id) AS businesses
FROM ({LABELLED_RATINGS}) LEFT JOIN businesses USING (business_id)
GROUP BY state
"""

_FEATURE_STATS = " UNION ALL ".join(
    f"""SELECT '{f}' AS feature, avg({f}) AS train_mean, stddev_pop({f}) AS train_deviation,
            if(min({f}) < max({f}) AND min(stars) < max(stars), corr({f}, stars), NULL)
                AS correlation,
            (SELECT avg({f}) FROM matrix WHERE dataset = 'val') AS val_mean
        FROM matrix WHERE dataset = 'train' AND stars IS NOT NULL"""
    for f in FEATURES
)

FEATURE_SCREENING = f"""
WITH matrix AS MATERIALIZED ({FEATURE_MATRIX})
SELECT feature, if(abs(COLUMNS(* EXCLUDE feature)) <= 1e-9, 0, COLUMNS(* EXCLUDE feature))
FROM ({_FEATURE_STATS})
"""
