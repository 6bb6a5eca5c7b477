"""DuckDB reference SQL for the final state of each stream after all input has been processed.

The streaming means and similarities match their batch versions, so they need no separate SQL.
"""

from starcast.plans.collaborative_sql import PREDICTIONS
from starcast.plans.features_sql import (
    CHECKIN_TOTALS,
    PHOTO_SENTIMENT,
    TIP_SENTIMENT,
    score_sql,
)
from starcast.plans.ingest_sql import NEWEST_JSON_LINES, RATING_LINES

BUSINESS_ACTIVITY = f"""
SELECT business_id, coalesce(tip_count, 0) AS tip_count, coalesce(t.score, 0) AS tip_score,
       coalesce(photo_count, 0) AS photo_count, coalesce(p.score, 0) AS photo_score
FROM ({TIP_SENTIMENT}) t FULL JOIN ({PHOTO_SENTIMENT}) p USING (business_id)
"""

MONTHLY_TIP_SENTIMENT = f"""
SELECT business_id, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month_start,
       count(*) AS tip_count, sum({score_sql("text", False)})::BIGINT AS score,
       count(*) FILTER (epoch_us(received_at) - epoch_us(posted_at) > 86400e6) AS late_count
FROM tips WHERE posted_at IS NOT NULL
GROUP BY business_id, month_start
"""

FILE_RECEIPTS = f"""
SELECT file_name, count(*) FILTER (status = 'header') AS n_headers,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       count(*) FILTER (status = 'rejected') AS n_rejected,
       coalesce(sum(stars) FILTER (status = 'accepted'), 0) AS stars_sum
FROM ({RATING_LINES}) GROUP BY file_name
"""

MERGED_CHECKIN_TOTALS = f"""
WITH sent AS (FROM ({NEWEST_JSON_LINES}) WHERE feed = 'checkin')
SELECT id AS business_id, line_id,
       coalesce(list_sum(json_extract_string(doc, '$.time.*')::BIGINT[]), 0)::BIGINT AS total
FROM sent
UNION ALL
SELECT business_id, NULL, total FROM ({CHECKIN_TOTALS})
WHERE business_id NOT IN (SELECT id FROM sent)
"""

ERRORS_BY_BUSINESS = f"""
SELECT business_id, count(*) AS n, avg(stars) AS mean_stars, avg(cf) AS mean_cf,
       sqrt(avg(pow(cf - stars, 2))) AS rmse
FROM ({PREDICTIONS}) WHERE stars IS NOT NULL GROUP BY business_id
"""
