"""DuckDB reference SQL for the ingestion queries."""

from segmill.queries.inputs_sql import CUSTOMERS_CTE, UPLOADS_CTE

VALIDATE_UPLOAD_FILES = f"""
WITH {UPLOADS_CTE}
SELECT file_id, verdict,
       CASE verdict WHEN 'missing_columns' THEN lacking WHEN 'bad_type' THEN mistyped END AS culprits,
       if(verdict IN ('not_found', 'parse_error'), NULL, coalesce(data_rows, 0)) AS data_rows
FROM files"""

LOAD_CUSTOMER_FILES = f"""
WITH {UPLOADS_CTE}
SELECT file_id, customer_id, genre, age, annual_income, spending_score FROM loaded"""

RELOAD_CUSTOMER_BASE = f"""
WITH {CUSTOMERS_CTE}, {UPLOADS_CTE},
winners AS (
    SELECT * FROM loaded WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY received_at DESC, file_id DESC, line DESC) = 1)
SELECT customer_id, mall_id, genre, age, annual_income, spending_score,
       if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted') AS origin, file_id
FROM winners
UNION ALL
SELECT customer_id, mall_id, genre, age, annual_income, spending_score, 'kept', NULL
FROM customers ANTI JOIN winners USING (customer_id)"""
