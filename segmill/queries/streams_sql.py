"""DuckDB SQL that computes the final results of the streaming queries."""

from segmill.queries.inputs_sql import SCORED_CTE, UPLOADS_CTE

STREAM_SCORE_REQUESTS = f"""
WITH {SCORED_CTE}
SELECT request_id, if(segment IS NULL, 'refused', 'scored') AS status, segment, distance, persona_key
FROM requests LEFT JOIN scored USING (request_id) WHERE EXISTS (SELECT * FROM options WHERE recency = 1)"""

STREAM_LATEST_SEGMENT = f"""
WITH {SCORED_CTE}
SELECT customer_id, request_id, as_of, segment, persona_key,
       count(*) OVER (PARTITION BY customer_id) AS requests
FROM scored WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC, request_id DESC) = 1"""

STREAM_DAILY_SEGMENT_SIZES = f"""
WITH {SCORED_CTE}
SELECT as_of::DATE AS request_day, segment, count(*) AS requests, avg(annual_income) AS avg_income,
       avg(spending_score) AS avg_spending, avg(distance) AS avg_distance
FROM scored GROUP BY ALL"""

STREAM_FEATURE_DRIFT = f"""
WITH {SCORED_CTE},
cells AS (
    SELECT as_of::DATE AS request_day, unnest(scaler) AS fitted,
           unnest([annual_income, spending_score]) AS value
    FROM valid, usable WHERE recency = 1)
SELECT request_day, fitted.feature AS feature, count(value) AS value_count,
       count(*) - count(value) AS missing, avg(value) AS day_mean, stddev_pop(value) AS day_std,
       (day_mean - fitted.mean) / fitted.scale AS delta
FROM cells GROUP BY request_day, fitted"""

STREAM_UPLOAD_INTAKE = f"""
WITH {UPLOADS_CTE}
SELECT files.mall_id, count(DISTINCT file_id) FILTER (verdict = 'ok') AS files_accepted,
       count(*) FILTER (verdict <> 'ok') AS files_refused, count(line) AS rows_loaded,
       count(DISTINCT customer_id) AS customers, max(loaded.received_at) AS last_accepted_at
FROM files LEFT JOIN loaded USING (file_id) GROUP BY files.mall_id"""
