"""DuckDB reference SQL for the feature queries."""

from segmill.queries.inputs_sql import CUSTOMERS_CTE, POINTS_CTE

_IMPUTED_CTE = f"""{CUSTOMERS_CTE},
fillers AS (
    SELECT median(age) AS usual_age, median(annual_income) AS usual_income,
           median(spending_score) AS usual_spending,
           (SELECT genre FROM customers WHERE genre IS NOT NULL
            GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS usual_genre
    FROM customers),
imputed AS (
    SELECT customer_id, coalesce(genre, usual_genre) AS genre, coalesce(age, usual_age) AS age,
           coalesce(annual_income, usual_income) AS annual_income,
           coalesce(spending_score, usual_spending) AS spending_score,
           [name FOR name IN [if(genre IS NULL, 'genre', ''), if(age IS NULL, 'age', ''),
                              if(annual_income IS NULL, 'annual_income', ''),
                              if(spending_score IS NULL, 'spending_score', '')] IF name <> ''] AS filled
    FROM customers, fillers)"""

_SCALER_FIT_CTE = f"""{_IMPUTED_CTE},
fit AS (
    SELECT [avg(age), avg(annual_income), avg(spending_score)] AS means,
           [if(deviation = 0, 1, deviation) FOR deviation
            IN [stddev_pop(age), stddev_pop(annual_income), stddev_pop(spending_score)]] AS scales,
           list(DISTINCT genre ORDER BY genre) FILTER (genre IS NOT NULL) AS genres
    FROM imputed)"""

_FEATURES_EXPR = """list_concat(
    [(coalesce(age, usual_age) - means[1]) / scales[1],
     (coalesce(annual_income, usual_income) - means[2]) / scales[2],
     (coalesce(spending_score, usual_spending) - means[3]) / scales[3]],
    [(known = coalesce(genre, usual_genre))::DOUBLE FOR known IN genres]) AS features"""

PREPARE_FEATURE_TABLE = f"""
WITH {POINTS_CTE}
SELECT customer_id, income_filled, spending_filled, x AS z_income, y AS z_spending FROM points"""

IMPUTE_MISSING_VALUES = f"WITH {_IMPUTED_CTE} SELECT * FROM imputed"

ENCODE_ALL_FEATURES = f"WITH {_SCALER_FIT_CTE} SELECT customer_id, {_FEATURES_EXPR} FROM customers, fillers, fit"

TRANSFORM_NEW_CUSTOMERS = f"""
WITH {_SCALER_FIT_CTE}
SELECT request_id, {_FEATURES_EXPR} FROM (SELECT DISTINCT * FROM score_requests), fillers, fit"""
