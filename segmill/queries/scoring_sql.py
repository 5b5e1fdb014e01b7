"""DuckDB SQL equivalents of the scoring queries."""

from segmill.queries.inputs_sql import (
    CUSTOMERS_CTE,
    DISTANCE_EXPR,
    MODELS_CTE,
    RANGE_VIOLATIONS_EXPR,
    REQUESTS_CTE,
    SCORED_CTE,
    UPLOADS_CTE,
)

_ASSIGNMENTS_CTE = f"""{CUSTOMERS_CTE}, {MODELS_CTE},
placed AS (
    SELECT * FROM customers, options
    QUALIFY row_number() OVER (PARTITION BY customer_id, model_id ORDER BY {DISTANCE_EXPR}, segment) = 1)"""

VALIDATE_SAVED_MODELS = f"""
WITH {MODELS_CTE}
SELECT model_id, verdict,
       (SELECT count(*) FROM model_centers c WHERE c.model_id = v.model_id AND complete)::INT
           AS complete_centers,
       model_id IN (SELECT model_id FROM usable WHERE recency = 1) AS is_live
FROM verdicts v"""

SCORE_NEW_CUSTOMERS = f"""
WITH {SCORED_CTE}
SELECT request_id, customer_id, segment, distance, persona_key, persona_name, strategy
FROM scored LEFT JOIN persona_catalog USING (persona_key)"""

_UPLOADS_WITH_OPTIONAL_IDS_CTE = UPLOADS_CTE.replace(
    "FILTER (NOT present)", "FILTER (NOT present AND place > 1)"
)

SCORE_UPLOADED_FILES = f"""
WITH {MODELS_CTE}, {_UPLOADS_WITH_OPTIONAL_IDS_CTE},
placed AS (
    SELECT *, {RANGE_VIOLATIONS_EXPR} AS problems, {DISTANCE_EXPR} AS distance, len(problems) = 0 AS is_valid
    FROM loaded, options WHERE recency = 1
    QUALIFY row_number() OVER (PARTITION BY file_id, line ORDER BY distance, segment) = 1)
SELECT file_id, line AS line_number, customer_id, problems, if(is_valid, segment, NULL) AS segment,
       if(is_valid, distance, NULL) AS distance, if(is_valid, placed.persona_key, NULL) AS persona_key,
       persona_name, strategy
FROM placed LEFT JOIN persona_catalog ON is_valid AND persona_catalog.persona_key = placed.persona_key"""

SCORE_WITH_MODEL_IN_FORCE = f"""
WITH {MODELS_CTE}, {REQUESTS_CTE},
dated AS (
    SELECT *, (SELECT arg_min(model_id, recency) FROM usable WHERE saved_at <= as_of) AS model_id FROM valid)
SELECT request_id, model_id, segment, {DISTANCE_EXPR} AS distance, persona_key
FROM dated LEFT JOIN options USING (model_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, segment) = 1"""

MODEL_CHANGE_IMPACT = f"""
WITH {_ASSIGNMENTS_CTE},
moves AS (
    SELECT coalesce(max(persona_key) FILTER (recency = 2), 'none') AS old_persona,
           coalesce(max(persona_key) FILTER (recency = 1), 'none') AS new_persona
    FROM customers LEFT JOIN placed USING (customer_id)
    WHERE (SELECT count(*) FROM usable) >= 2 GROUP BY customer_id)
SELECT old_persona, new_persona, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY old_persona) AS share_of_old
FROM moves GROUP BY old_persona, new_persona"""

CENTERS_IN_ORIGINAL_UNITS = f"""
WITH {_ASSIGNMENTS_CTE},
counts AS (SELECT model_id, segment, count(*) AS customers FROM placed GROUP BY ALL)
SELECT model_id, segment, if(complete, center[1] * income.scale + income.mean, NULL) AS center_income,
       if(complete, center[2] * spending.scale + spending.mean, NULL) AS center_spending,
       coalesce(customers, 0) AS customers
FROM usable JOIN model_centers USING (model_id) LEFT JOIN counts USING (model_id, segment)"""

MALL_PERSONA_MIX = f"""
WITH {_ASSIGNMENTS_CTE}
SELECT mall_id, segment, persona_key, count(*) AS customers,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY mall_id) AS mall_percentage,
       100.0 * sum(count(*)) OVER (PARTITION BY segment) / sum(count(*)) OVER () AS chain_percentage,
       avg(annual_income) AS avg_income, avg(spending_score) AS avg_spending
FROM placed WHERE recency = 1 GROUP BY mall_id, segment, persona_key QUALIFY mall_id IS NOT NULL"""
