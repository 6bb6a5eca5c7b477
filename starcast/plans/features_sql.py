"""DuckDB SQL reference queries for ``plans.features``."""

from starcast.functions.attributes import STATES
from starcast.functions.sentiment import STANDARD_LEXICON, Lexicon
from starcast.operators.features import FEATURES, PARKING_TYPES


def tokens_sql(text: str, strip: bool) -> str:
    """Build a SQL expression that splits ``text`` into a list of lowercase tokens."""
    lowered = f"lower(coalesce({text}, ''))"
    cleaned = f"regexp_replace({lowered}, '[!,.]', '', 'g')" if strip else lowered
    return f"string_split({cleaned}, ' ')"


def score_sql(text: str, strip: bool, lexicon: Lexicon = STANDARD_LEXICON) -> str:
    """Build a SQL expression for the positive token count minus the negative token count."""
    count_template = f"len([t FOR t IN {tokens_sql(text, strip)} IF t IN {{}}])"
    return f"({count_template.format(lexicon.positive)} - {count_template.format(lexicon.negative)})"


def _flag_sql(key: str) -> str:
    return f"""CASE WHEN attributes['{key}'] IN ('True', 'true', '1') THEN 1
                    WHEN map_contains(attributes, '{key}') THEN 0 ELSE 0.5 END::DOUBLE"""


def _parking_sql(name: str) -> str:
    pattern = rf"""[''"]{name}[''"]\s*:\s*([^,}}]*[^,}}\s])"""
    value = f"regexp_extract(attributes['BusinessParking'], '{pattern}', 1)"
    return f"""CASE WHEN coalesce({value}, '') = '' THEN -1
                    WHEN regexp_full_match({value}, 'True|u?[''"]True[''"]')
                      OR try_cast({value} AS DOUBLE) = 1 THEN 1 ELSE 0 END AS {name}"""


# SELECT list for any relation with the ``businesses`` schema.
PROFILE_COLUMNS = f"""
    business_id, review_count, stars,
    CASE WHEN regexp_full_match(attributes['RestaurantsPriceRange2'], '[0-9]{{1,9}}')
         THEN attributes['RestaurantsPriceRange2']::INT ELSE 0 END AS business_price,
    CASE attributes['NoiseLevel'] WHEN 'quiet' THEN 1 WHEN 'average' THEN 2 WHEN 'loud' THEN 3
         WHEN 'very_loud' THEN 4 ELSE 2.5 END::DOUBLE AS noise,
    {_flag_sql("GoodForKids")} AS business_kids,
    {_flag_sql("RestaurantsReservations")} AS reserve,
    CASE attributes['RestaurantsAttire'] WHEN 'casual' THEN 1 WHEN 'formal' THEN 2
         WHEN 'dressy' THEN 3 ELSE 0 END AS attire,
    {_flag_sql("RestaurantsTakeOut")} AS takeout,
    {_flag_sql("RestaurantsDelivery")} AS delivery,
    state, {", ".join(map(_parking_sql, PARKING_TYPES))}, coalesce(is_open, -1) AS is_open,
    {_flag_sql("RestaurantsTableService")} AS table_service, latitude, longitude
"""

BUSINESS_PROFILE = f"SELECT {PROFILE_COLUMNS} FROM businesses"

BUSINESS_STATE_CODES = f"""
SELECT business_id, state, coalesce(list_position({list(STATES)}, state), 0)::INT AS state_code
FROM businesses
"""

TIP_SCORES = f"""
SELECT business_id, text, {score_sql("text", False)}::INT AS score,
       {score_sql("text", True)}::INT AS stripped_score
FROM tips
"""

TIP_SENTIMENT = f"""
SELECT business_id, count(*) AS tip_count, sum({score_sql("text", False)})::BIGINT AS score
FROM tips GROUP BY business_id
"""

PHOTO_SENTIMENT = f"""
SELECT business_id, count(*) AS photo_count, sum({score_sql("caption", True)})::BIGINT AS score
FROM photos GROUP BY business_id
"""

CHECKIN_TOTALS = """
SELECT business_id, coalesce(list_sum(map_values(time_counts)), 0)::BIGINT AS total FROM checkins
"""

TOP_CHECKIN_BUSINESSES = f"""
SELECT row_number() OVER (ORDER BY total DESC, business_id)::INT AS place, business_id, total
FROM ({CHECKIN_TOTALS}) QUALIFY place <= 5
"""

IMPUTATION_MEANS = """
SELECT (SELECT avg(review_count) FROM user_profiles) AS user_review_count,
       (SELECT avg(average_stars) FROM user_profiles) AS user_avg_stars,
       avg(review_count) AS business_review_count, avg(stars) AS business_stars,
       avg(latitude) AS lat, avg(longitude) AS long
FROM businesses
"""

USER_FEATURES = """
SELECT *, if(user_review_count = 0, 0, useful / user_review_count) AS review_useful,
       if(user_avg_stars = 0, 0, review_useful / user_avg_stars) AS star_useful
FROM (SELECT user_id, coalesce(review_count, avg(review_count) OVER ()) AS user_review_count,
             coalesce(useful, 0)::DOUBLE AS useful,
             coalesce(average_stars, avg(average_stars) OVER ()) AS user_avg_stars
      FROM user_profiles)
"""

OPTIONAL_BUSINESS_FEATURES = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(review_count, avg(review_count) OVER ()) AS review_count,
                      coalesce(stars, avg(stars) OVER ()) AS stars)
    FROM ({BUSINESS_PROFILE}))
SELECT business_id, noise, takeout, delivery, table_service, coalesce(tip_count, 0) AS tip_len,
       coalesce(t.score, 0) AS tip_score, coalesce(p.score, 0) AS photo_score,
       if(stars = 0, 0, review_count / stars) AS star_review_count, stars * attire AS star_attire
FROM filled
LEFT JOIN ({TIP_SENTIMENT}) t USING (business_id)
LEFT JOIN ({PHOTO_SENTIMENT}) p USING (business_id)
"""

FEATURE_MATRIX = f"""
WITH pairs AS (
    SELECT 'train' AS dataset, * FROM train_ratings UNION ALL SELECT 'val', * FROM val_ratings),
means AS ({IMPUTATION_MEANS}),
profiles AS (
    SELECT {PROFILE_COLUMNS}
    FROM (SELECT DISTINCT business_id FROM pairs) LEFT JOIN businesses USING (business_id)),
filled AS (
    SELECT pairs.*, b.* EXCLUDE (business_id, stars, state), coalesce(u.useful, 0) AS useful,
        coalesce(u.review_count, (SELECT user_review_count FROM means)) AS user_review_count,
        coalesce(u.average_stars, (SELECT user_avg_stars FROM means)) AS user_avg_stars,
        coalesce(b.review_count, (SELECT business_review_count FROM means))
            AS business_review_count,
        coalesce(b.stars, (SELECT business_stars FROM means)) AS business_stars,
        coalesce(b.latitude, (SELECT lat FROM means)) AS lat,
        coalesce(b.longitude, (SELECT long FROM means)) AS long,
        coalesce(s.state_code, 0) AS state, coalesce(c.total, 0) AS checkin,
        coalesce(p.photo_count, 0) AS photo_len, coalesce(t.score, 0) AS tip_score
    FROM pairs
    LEFT JOIN user_profiles u ON u.user_id = pairs.user_id
    LEFT JOIN profiles b ON b.business_id = pairs.business_id
    LEFT JOIN ({BUSINESS_STATE_CODES}) s ON s.business_id = pairs.business_id
    LEFT JOIN ({CHECKIN_TOTALS}) c ON c.business_id = pairs.business_id
    LEFT JOIN ({PHOTO_SENTIMENT}) p ON p.business_id = pairs.business_id
    LEFT JOIN ({TIP_SENTIMENT}) t ON t.business_id = pairs.business_id),
derived AS (
    SELECT *, business_price * tip_score AS price_rating, business_price * noise AS price_noise,
        business_price * business_kids AS price_kid,
        if(business_stars = 0, 0, business_price / business_stars) AS price_star,
        if(user_review_count = 0, 0, useful / user_review_count) AS review_useful,
        if(user_avg_stars * user_review_count = 0, 0, useful / (user_avg_stars * user_review_count))
            AS star_useful
    FROM filled)
SELECT dataset, user_id, business_id, stars, {", ".join(f"{f}::DOUBLE AS {f}" for f in FEATURES)}
FROM derived
"""

_SCALES = ", ".join(
    f"avg({f}) AS mean_{f}, if(min({f}) = max({f}), 1, stddev_pop({f})) AS deviation_{f}"
    for f in FEATURES
)
_Z_SCORES = ", ".join(f"({f} - mean_{f}) / deviation_{f} AS {f}" for f in FEATURES)

STANDARDIZED_FEATURES = f"""
WITH matrix AS MATERIALIZED ({FEATURE_MATRIX}),
scales AS (SELECT {_SCALES} FROM matrix WHERE dataset = 'train' AND stars IS NOT NULL)
SELECT * REPLACE ({", ".join(f"if(abs({f}) <= 1e-9, 0, {f}) AS {f}" for f in FEATURES)})
FROM (SELECT dataset, user_id, business_id, stars, {_Z_SCORES} FROM matrix, scales)
"""

LEARNED_SENTIMENT = """
WITH words AS (
    SELECT business_id, unnest(string_split(translate(lower(text), '!,.', ''), ' ')) AS word
    FROM (SELECT business_id, text FROM tips UNION ALL SELECT business_id, caption FROM photos)),
counts AS (SELECT business_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
described AS (
    SELECT business_id, sum(n)::BIGINT AS n_words, max(stars) FILTER (stars BETWEEN 1 AND 5) stars,
           (('0x' || md5(business_id)[1:8])::BIGINT % 5)::INT AS fold
    FROM counts LEFT JOIN businesses USING (business_id) GROUP BY business_id),
shares AS (
    SELECT business_id, fold, word, n / (n_words + 20) AS share
    FROM counts JOIN described USING (business_id)),
training AS (
    SELECT held, business_id, stars, stars - avg(stars) OVER (PARTITION BY held) AS excess
    FROM described, range(5) folds(held) WHERE fold <> held AND stars IS NOT NULL),
sums AS (
    SELECT held, word, sum(share * excess) AS total, sum(share) + 0.3 AS evidence
    FROM training JOIN shares USING (business_id) GROUP BY ALL),
left_out AS (
    SELECT held, business_id, stars, sum(share * (total - share * excess) / (evidence - share)) raw
    FROM training JOIN shares USING (business_id) JOIN sums USING (held, word) GROUP BY ALL),
lines AS (
    SELECT held AS fold, if(var_pop(raw) > 1e-18, greatest(regr_slope(stars, raw), 0), 0) AS slope,
           avg(stars) AS mean_stars, avg(raw) AS mean_raw
    FROM left_out GROUP BY held),
scores AS (
    SELECT business_id, coalesce(sum(share * total / evidence), 0) AS raw
    FROM shares LEFT JOIN sums ON held = fold AND sums.word = shares.word GROUP BY business_id)
SELECT described.*,
       least(greatest(coalesce(mean_stars + slope * (raw - mean_raw), 3), 1), 5) AS text_stars
FROM described JOIN scores USING (business_id) LEFT JOIN lines USING (fold)
"""
