"""DuckDB SQL reference queries for ``plans.ingest``.

DuckDB keeps the first value of a duplicate JSON key and accepts ``NaN`` and trailing commas, so
those cases are tested against Python's parser instead.
"""

RATING_LINES = r"""
SELECT line_id, file_name, fields[1] AS user_id, fields[2] AS business_id,
       CASE WHEN regexp_full_match(fields[3], ' *[0-9]+(\.[0-9]+)? *')
            THEN try_cast(fields[3] AS DOUBLE) END AS stars,
       CASE WHEN fields[1:3] = ['user_id', 'business_id', 'stars'] THEN 'header'
            WHEN user_id <> '' AND business_id <> '' AND stars BETWEEN 1 AND 5 THEN 'accepted'
            ELSE 'rejected' END AS status
FROM (SELECT *, string_split(raw_line, ',') AS fields FROM csv_lines WHERE feed = 'ratings')
"""

ACCEPTED_RATINGS = f"""
SELECT line_id, user_id, business_id, stars FROM ({RATING_LINES}) WHERE status = 'accepted'
"""

ACCEPTED_PAIRS = """
SELECT line_id, fields[1] AS user_id, fields[2] AS business_id
FROM (SELECT *, string_split(raw_line, ',') AS fields FROM csv_lines WHERE feed = 'pairs')
WHERE fields[1] <> '' AND fields[2] <> '' AND fields[1:2] <> ['user_id', 'business_id']
"""

_JSON_INTEGER_TYPES = "('NULL', 'BIGINT', 'UBIGINT')"
_JSON_NUMBER_TYPES = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"

JSON_LINES = f"""
SELECT *,
    CASE WHEN feed NOT IN ('user', 'business', 'tip', 'photo', 'checkin') THEN 'unknown_feed'
         WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
         WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
         WHEN coalesce(id, '') = '' THEN 'no_id'
         WHEN feed = 'user' AND (json_type(doc, 'review_count') NOT IN {_JSON_INTEGER_TYPES}
                OR json_type(doc, 'useful') NOT IN {_JSON_INTEGER_TYPES}
                OR json_type(doc, 'average_stars') NOT IN {_JSON_NUMBER_TYPES})
           OR feed = 'business' AND (json_type(doc, 'review_count') NOT IN {_JSON_INTEGER_TYPES}
                OR json_type(doc, 'is_open') NOT IN {_JSON_INTEGER_TYPES}
                OR json_type(doc, 'stars') NOT IN {_JSON_NUMBER_TYPES}
                OR json_type(doc, 'latitude') NOT IN {_JSON_NUMBER_TYPES}
                OR json_type(doc, 'longitude') NOT IN {_JSON_NUMBER_TYPES}
                OR json_type(doc, 'attributes') NOT IN ('NULL', 'OBJECT'))
           OR feed = 'checkin' AND (json_type(doc, 'time') NOT IN ('NULL', 'OBJECT')
                OR len([t FOR t IN json_type(doc, '$.time.*') IF t NOT IN {_JSON_INTEGER_TYPES}]) > 0)
         THEN 'wrong_type' END AS reason
FROM (SELECT *, try_cast(raw_line AS JSON) AS doc,
             if(feed = 'user', doc ->> 'user_id', doc ->> 'business_id') AS id
      FROM json_lines)
"""

REJECTED_JSON_LINES = f"""
SELECT line_id, feed, file_name, reason FROM ({JSON_LINES}) WHERE reason IS NOT NULL
"""

NEWEST_JSON_LINES = f"""
SELECT *, count(*) OVER (PARTITION BY feed, id) AS versions
FROM ({JSON_LINES}) WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY feed, id)
"""

DELIVERED_BUSINESSES = f"""
SELECT id AS business_id, line_id, versions, (doc ->> 'review_count')::BIGINT AS review_count,
       (doc ->> 'stars')::DOUBLE AS stars, doc ->> 'state' AS state,
       (doc ->> 'is_open')::BIGINT AS is_open, (doc ->> 'latitude')::DOUBLE AS latitude,
       (doc ->> 'longitude')::DOUBLE AS longitude,
       CASE WHEN json_type(doc, 'attributes') = 'OBJECT'
            THEN map(json_keys(doc, 'attributes'), json_extract_string(doc, '$.attributes.*'))
       END AS attributes
FROM ({NEWEST_JSON_LINES}) WHERE feed = 'business'
"""

INGESTED_BUSINESSES = f"""
SELECT * EXCLUDE (attributes), cardinality(attributes)::INT AS attribute_count
FROM ({DELIVERED_BUSINESSES})
"""

INGESTED_TIPS_AND_PHOTOS = f"""
SELECT line_id, feed, id AS business_id, if(feed = 'photo', doc ->> 'photo_id', NULL) AS photo_id,
       if(feed = 'photo', doc ->> 'caption', doc ->> 'text') AS text
FROM ({JSON_LINES}) WHERE feed IN ('tip', 'photo') AND reason IS NULL
"""
