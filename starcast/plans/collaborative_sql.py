"""DuckDB SQL reference queries for ``plans.collaborative``."""

from starcast.plans.features_sql import BUSINESS_PROFILE
from starcast.plans.ingest_sql import ACCEPTED_PAIRS
from starcast.plans.ratings_sql import LABELLED_RATINGS
from starcast.plans.similarity_sql import ITEM_SIMILARITY_GLOBAL, SIMILARITY_OF_CELLS


def _model_ctes(
    ratings: str = LABELLED_RATINGS,
    pairs: str = "FROM val_ratings",
    similarities: str = SIMILARITY_OF_CELLS,
) -> str:
    """Build the CTEs for the mean ratings and each distinct pair's candidate neighbours."""
    return f"""
WITH rated AS ({ratings}),
pairs AS ({pairs}),
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM rated GROUP BY ALL),
business_means AS (SELECT business_id, avg(stars) AS business_mean FROM rated GROUP BY ALL),
cells AS (SELECT user_id, business_id, max(stars) AS stars FROM rated GROUP BY ALL),
histories AS MATERIALIZED (
    SELECT p.*, c.business_id AS neighbour_id, c.stars AS neighbour_stars
    FROM (SELECT DISTINCT user_id, business_id FROM pairs) p JOIN cells c USING (user_id)),
candidates AS (
    SELECT h.*, similarity,
           row_number() OVER (PARTITION BY user_id, business_id
                              ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS place
    FROM histories h JOIN ({similarities})
      ON business_a = least(business_id, neighbour_id)
     AND business_b = greatest(business_id, neighbour_id))"""


def cf_sql(full_support: str = "50", cold_business: str = "3") -> str:
    """Build the prediction expression from ``weighted``, ``support`` and the two mean columns."""
    capped_support = f"least(support, {full_support})"
    baseline = "(user_mean + business_mean) / 2"
    blended = f"{capped_support} * coalesce(weighted, 0) + ({full_support} - {capped_support}) * {baseline}"
    return f"""CASE WHEN business_mean IS NULL THEN {cold_business}
                    WHEN user_mean IS NULL THEN business_mean
                    ELSE greatest(1, least(5, ({blended}) / {full_support})) END"""


def _prediction_terms_sql(
    ctes: str, keep: str = "true", cold_business: str = "3"
) -> str:
    return f"""{ctes},
votes AS (
    SELECT user_id, business_id, sum(similarity * neighbour_stars) / sum(similarity) AS weighted,
           count(*) AS n_neighbours
    FROM candidates WHERE round(similarity, 9) > 0.2 AND {keep} GROUP BY ALL)
SELECT pairs.*, user_mean, business_mean, weighted, coalesce(n_neighbours, 0) AS support,
       {cf_sql(cold_business=cold_business)} AS cf
FROM pairs LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
LEFT JOIN votes USING (user_id, business_id)
"""


def _predictions_sql(terms_query: str) -> str:
    return f"SELECT * EXCLUDE (user_mean, business_mean, weighted, support), support FROM ({terms_query})"


PREDICTION_TERMS = _prediction_terms_sql(_model_ctes())
PREDICTIONS = _predictions_sql(PREDICTION_TERMS)
DELIVERED_PAIR_PREDICTIONS = _predictions_sql(
    _prediction_terms_sql(_model_ctes(pairs=ACCEPTED_PAIRS))
)
TOP_TEN_PREDICTIONS = _predictions_sql(
    _prediction_terms_sql(_model_ctes(), keep="place <= 10")
)
GLOBAL_CENTRING_PREDICTIONS = _predictions_sql(
    _prediction_terms_sql(_model_ctes(similarities=ITEM_SIMILARITY_GLOBAL))
)

_STRICT_SIMILARITY = f"""{SIMILARITY_OF_CELLS}
HAVING count(*) >= 3 AND min(a.stars) < max(a.stars) AND min(b.stars) < max(b.stars)
"""
STRICT_PREDICTIONS = _predictions_sql(
    _prediction_terms_sql(
        _model_ctes(similarities=_STRICT_SIMILARITY),
        cold_business="coalesce(user_mean, 3)",
    )
)

FOLDS = f"""
SELECT *, (('0x' || md5(user_id || ',' || business_id)[1:8])::BIGINT % 5)::INT AS fold
FROM ({LABELLED_RATINGS})
"""
OUT_OF_FOLD_PREDICTIONS = " UNION ALL ".join(
    _predictions_sql(
        _prediction_terms_sql(
            _model_ctes(f"{FOLDS} WHERE fold <> {fold}", f"{FOLDS} WHERE fold = {fold}")
        )
    )
    for fold in range(5)
)

COLD_START_PAIRS = f"""{_model_ctes()}
SELECT user_id, business_id, count(*) AS n_rows, user_mean IS NULL AS cold_user,
       business_mean IS NULL AS cold_business, user_mean, business_mean,
       coalesce(business_mean, 3) AS fallback
FROM pairs LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
WHERE user_mean IS NULL OR business_mean IS NULL
GROUP BY user_id, business_id, user_mean, business_mean
"""

RANKED_NEIGHBOURS = (
    f"{_model_ctes()} SELECT * FROM candidates WHERE round(similarity, 9) > 0.2"
)

PARAMETER_SWEEP = f"""{_model_ctes()},
thresholds AS (SELECT unnest([0, 20, 40, 60, 80]) AS threshold_pct),
grid AS (SELECT threshold_pct, unnest([10, 25, 50, 100]) AS full_support FROM thresholds),
votes AS (
    SELECT user_id, business_id, threshold_pct, count(*) AS n_neighbours,
           sum(similarity * neighbour_stars) / sum(similarity) AS weighted
    FROM candidates JOIN thresholds ON round(similarity, 9) > threshold_pct / 100 GROUP BY ALL),
scored AS (
    SELECT threshold_pct, full_support, stars, coalesce(n_neighbours, 0) AS support,
           {cf_sql("full_support")} AS cf
    FROM grid LEFT JOIN pairs ON stars IS NOT NULL
    LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
    LEFT JOIN votes USING (user_id, business_id, threshold_pct))
SELECT threshold_pct, full_support, count(stars) AS n,
       avg(support) FILTER (stars IS NOT NULL) AS mean_support,
       sqrt(avg(pow(cf - stars, 2))) AS rmse
FROM scored GROUP BY ALL
"""

_FROM_SCORED = f"FROM ({PREDICTION_TERMS}) WHERE stars IS NOT NULL"

ERROR_HISTOGRAM = f"""
WITH errors AS MATERIALIZED (SELECT round(cf - stars, 9) AS e {_FROM_SCORED})
SELECT band::INT AS band,
       (SELECT count(*) FROM errors WHERE least(floor(e), 4) = band) AS n_signed,
       (SELECT count(*) FROM errors WHERE least(floor(abs(e)), 4) = band) AS n_absolute
FROM range(5) bands(band)
"""

BASELINE_ERRORS = f"""
WITH scored AS (SELECT *, (SELECT avg(stars) FROM train_ratings) AS overall {_FROM_SCORED}),
errors AS (
    SELECT predictor, CASE predictor
        WHEN 'global_mean' THEN overall
        WHEN 'user_mean' THEN coalesce(user_mean, overall)
        WHEN 'business_mean' THEN coalesce(business_mean, overall)
        WHEN 'both_means' THEN (coalesce(user_mean, overall) + coalesce(business_mean, overall)) / 2
        ELSE cf END - stars AS e, stars
    FROM unnest(['global_mean', 'user_mean', 'business_mean', 'both_means', 'cf']) p(predictor)
    LEFT JOIN scored ON true)
SELECT predictor, count(stars) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM errors GROUP BY predictor
"""

ERRORS_BY_SEGMENT = f"""
SELECT dimension, segment, count(*) AS n, avg(stars) AS mean_stars, avg(cf) AS mean_cf,
       sqrt(avg(pow(cf - stars, 2))) AS rmse
FROM (SELECT scored.stars, cf, unnest(['state', 'price', 'start']) AS dimension,
             unnest([coalesce(state, '(none)'), coalesce(business_price, 0)::VARCHAR,
                     CASE WHEN business_mean IS NULL THEN 'cold_business'
                          WHEN user_mean IS NULL THEN 'cold_user' ELSE 'warm' END]) AS segment
      FROM ({_FROM_SCORED}) scored LEFT JOIN ({BUSINESS_PROFILE}) USING (business_id))
GROUP BY dimension, segment
"""

_HELD_OUT = """
SELECT user_id, business_id, max(stars) AS stars
FROM val_ratings WHERE stars IS NOT NULL GROUP BY ALL
"""

RANKING_QUALITY = f"""
SELECT user_id, count(*) AS n, arg_min(business_id, place) AS top_business_id,
       sum(stars / log2(place + 1)) FILTER (place <= 10)
           / sum(stars / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
FROM (SELECT *,
             row_number() OVER (PARTITION BY user_id
                                ORDER BY round(cf, 9) DESC, business_id) AS place,
             row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS ideal
      FROM ({_prediction_terms_sql(_model_ctes(pairs=_HELD_OUT))}))
GROUP BY user_id HAVING count(*) >= 2
"""
