"""Common table expressions (CTEs) shared by the DuckDB reference SQL."""

CUSTOMERS_CTE = "customers AS (SELECT DISTINCT * FROM shoppers)"

# Customers with imputed and standardized income and spending, plus the quartiles of both features.
POINTS_CTE = f"""{CUSTOMERS_CTE},
quartiles AS (
    SELECT quantile_cont(annual_income, 0.25) AS income_q1, quantile_cont(annual_income, 0.75) AS income_q3,
           quantile_cont(spending_score, 0.25) AS spending_q1,
           quantile_cont(spending_score, 0.75) AS spending_q3
    FROM customers),
filled AS (
    SELECT *, coalesce(annual_income, median(annual_income) OVER ()) AS income_filled,
           coalesce(spending_score, median(spending_score) OVER ()) AS spending_filled
    FROM customers),
points AS (
    SELECT *,
           (income_filled - avg(income_filled) OVER ())
               / coalesce(nullif(stddev_pop(income_filled) OVER (), 0), 1) AS x,
           (spending_filled - avg(spending_filled) OVER ())
               / coalesce(nullif(stddev_pop(spending_filled) OVER (), 0), 1) AS y
    FROM filled)"""

# Segment members for all runs and for the active (last finished) run.
MEMBERS_CTE = f"""{POINTS_CTE},
members AS (SELECT * FROM (SELECT DISTINCT * FROM run_labels) JOIN points USING (customer_id)),
active_run AS (SELECT run_key FROM past_runs ORDER BY finished_at DESC, run_key LIMIT 1),
active_members AS (SELECT * FROM members JOIN active_run USING (run_key))"""

# Income and spending bands. Requires center_income, center_spending and the four quartile columns.
BAND_EXPRS = """
    CASE WHEN center_income < income_q1 THEN 'low' WHEN center_income > income_q3 THEN 'high'
         ELSE 'mid' END AS income_band,
    CASE WHEN center_spending < spending_q1 THEN 'low' WHEN center_spending > spending_q3 THEN 'high'
         ELSE 'mid' END AS spending_band"""

# Per-segment aggregates. `named` adds each segment's persona and its catalog entry.
SEGMENTS_CTE = f"""{MEMBERS_CTE},
top_genres AS (
    SELECT run_key, segment, genre AS top_genre FROM members WHERE genre IS NOT NULL
    GROUP BY run_key, segment, genre
    QUALIFY row_number() OVER (PARTITION BY run_key, segment ORDER BY count(*) DESC, genre) = 1),
figures AS (
    SELECT run_key, segment, count(*) AS customers,
           round_even(1000.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_key), 0) / 10 AS percentage,
           avg(age) AS age_mean, avg(annual_income) AS income_mean, avg(spending_score) AS spending_mean,
           avg(income_filled) AS center_income, avg(spending_filled) AS center_spending,
           avg(x) AS cx, avg(y) AS cy, stddev_samp(annual_income) AS income_std
    FROM members GROUP BY run_key, segment),
segments AS (SELECT *, {BAND_EXPRS} FROM figures LEFT JOIN top_genres USING (run_key, segment), quartiles),
named AS (
    SELECT * FROM (
        SELECT segments.*, coalesce(persona_key, 'mainstream') AS persona_key
        FROM segments LEFT JOIN persona_rules USING (income_band, spending_band))
    LEFT JOIN persona_catalog USING (persona_key))"""

# Validation status of each saved model, the usable models ranked by recency, and their valid centroids.
MODELS_CTE = """
verdicts AS (
    SELECT *, CASE
        WHEN model_version IS NULL OR algorithm IS NULL OR config IS NULL OR centers IS NULL
             OR personas IS NULL THEN 'missing_fields'
        WHEN model_version <> '0.2.0' THEN 'version_mismatch'
        WHEN coalesce(len(scaler), 0) = 0 OR len(scaler) > len([s FOR s IN scaler IF s.feature IS NOT NULL
             AND s.median IS NOT NULL AND s.mean IS NOT NULL AND s.scale > 0]) THEN 'not_fitted'
        WHEN [s.feature FOR s IN scaler] <> ['annual_income', 'spending_score'] THEN 'feature_mismatch'
        WHEN algorithm NOT IN ('kmeans', 'agglomerative', 'dbscan', 'gmm') THEN 'unknown_algorithm'
        WHEN len(centers) = 0 THEN 'no_centers'
        WHEN len(centers) <> len(personas) THEN 'persona_count_mismatch'
        ELSE 'usable' END AS verdict
    FROM saved_models),
usable AS (
    SELECT *, scaler[1] AS income, scaler[2] AS spending,
           row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS recency
    FROM verdicts WHERE verdict = 'usable'),
model_centers AS (
    SELECT *, personas[segment + 1] AS persona_key,
           coalesce(len(center) = 2 AND isfinite(center[1]) AND isfinite(center[2]), false) AS complete
    FROM (SELECT model_id, personas, unnest(centers) AS center, unnest(range(len(centers)))::INT AS segment
          FROM saved_models)),
options AS (
    SELECT model_id, recency, income, spending, segment, center, persona_key
    FROM usable JOIN model_centers USING (model_id) WHERE complete)"""

# Euclidean distance from an imputed, standardized customer record to a centroid in `options`.
DISTANCE_EXPR = """sqrt(
    pow((coalesce(annual_income, income.median) - income.mean) / income.scale - center[1], 2)
    + pow((coalesce(spending_score, spending.median) - spending.mean) / spending.scale - center[2], 2))"""

# Names of the out-of-range columns in a customer record.
RANGE_VIOLATIONS_EXPR = """[problem FOR problem IN [
    if(age NOT BETWEEN 10 AND 100, 'age', NULL),
    if(annual_income NOT BETWEEN 1 AND 200, 'annual_income', NULL),
    if(spending_score NOT BETWEEN 1 AND 100, 'spending_score', NULL)] IF problem IS NOT NULL]"""

# Deduplicated scoring requests with their range violations, and the valid subset.
REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT *, coalesce(requested_at, received_at) AS as_of, {RANGE_VIOLATIONS_EXPR} AS problems
    FROM score_requests),
valid AS (SELECT * FROM requests WHERE len(problems) = 0)"""

# Valid requests assigned to the nearest centroid of the live model.
SCORED_CTE = f"""{MODELS_CTE}, {REQUESTS_CTE},
scored AS (
    SELECT *, {DISTANCE_EXPR} AS distance FROM valid, options WHERE recency = 1
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, segment) = 1)"""

# Validation status of each uploaded file, and the typed rows parsed from the accepted files.
UPLOADS_CTE = r"""
file_lines AS (
    SELECT file_id, unnest(texts) AS text, unnest(range(len(texts))) AS line
    FROM (SELECT file_id, [text FOR text IN string_split_regex(
              regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF text <> ''] AS texts
          FROM upload_files)),
split_lines AS (
    SELECT file_id, line,
           regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') AS sound,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM file_lines),
headed AS (
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line) AS header FROM split_lines),
required(place, title) AS (
    VALUES (1, 'CustomerID'), (2, 'Genre'), (3, 'Age'), (4, 'Annual Income (k$)'),
           (5, 'Spending Score (1-100)')),
cells AS (
    SELECT file_id, line, place, title, list_contains(header, title) AS present,
           fields[list_position(header, title)] AS raw,
           if(raw IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, raw) AS cell
    FROM headed, required WHERE line > 0),
file_columns AS (
    SELECT file_id, place, title, bool_and(present) AS present,
           coalesce(bool_or(NOT regexp_full_match(cell, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')), false) AS texty
    FROM cells GROUP BY ALL),
findings AS (
    SELECT file_id, string_agg(title, '|' ORDER BY place) FILTER (NOT present) AS lacking,
           string_agg(title, '|' ORDER BY place) FILTER (texty <> (title = 'Genre')) AS mistyped
    FROM file_columns GROUP BY ALL),
shapes AS (
    SELECT file_id, bool_or(NOT sound OR len(fields) > len(header)) AS broken, max(line) AS data_rows
    FROM headed GROUP BY ALL),
files AS (
    SELECT *, CASE WHEN content IS NULL THEN 'not_found' WHEN broken THEN 'parse_error'
                   WHEN coalesce(data_rows, 0) = 0 THEN 'empty'
                   WHEN lacking IS NOT NULL THEN 'missing_columns'
                   WHEN mistyped IS NOT NULL THEN 'bad_type' ELSE 'ok' END AS verdict
    FROM upload_files LEFT JOIN shapes USING (file_id) LEFT JOIN findings USING (file_id)),
loaded AS (
    SELECT file_id, mall_id, received_at, line,
           split_part(trim(max(cell) FILTER (place = 1)), '.', 1)::BIGINT AS customer_id,
           max(cell) FILTER (place = 2) AS genre, (max(cell) FILTER (place = 3))::DOUBLE AS age,
           (max(cell) FILTER (place = 4))::DOUBLE AS annual_income,
           (max(cell) FILTER (place = 5))::DOUBLE AS spending_score
    FROM cells JOIN files USING (file_id) WHERE verdict = 'ok' GROUP BY ALL)"""
