"""DuckDB reference SQL for the export queries."""

from segmill.operators.reports import DEFAULT_ADVICE
from segmill.queries.inputs_sql import MEMBERS_CTE
from segmill.queries.segments_sql import DESCRIPTIONS_CTE

EXPORT_SEGMENTED_CUSTOMERS = f"""
WITH {MEMBERS_CTE}
SELECT customer_id, nullif(genre, '') AS genre, age, annual_income, spending_score, mall_id,
       nullif(notes, '') AS notes, segment
FROM customers LEFT JOIN (SELECT customer_id, segment FROM active_members) USING (customer_id)"""

EXPORT_SEGMENT_SUMMARY = f"""
WITH {DESCRIPTIONS_CTE}
SELECT segment, nullif(persona_name, '') AS persona_name, customers, percentage, summary AS profile,
       array_to_string(characteristics, ', ') AS key_characteristics, nullif(strategy, '') AS strategy
FROM portraits JOIN active_run USING (run_key)"""

EXPORT_INSIGHTS_REPORT = f"""
WITH {DESCRIPTIONS_CTE}
SELECT segment, concat(
    'Cluster ', segment, ' - ', persona_name, ' (', trim(description), ')', chr(10),
    '  Size: ', customers, ' customers (', shown[1], '% of total) | Avg Age: ', shown[2],
    ' | Avg Income: $', shown[3], 'k | Avg Spending: ', shown[4], ' | Top Genre: ', genre, chr(10),
    '  Strategy: ', strategy) AS block
FROM portraits JOIN active_run USING (run_key)"""

_ADVICE_EXPRS = ", ".join(
    f"coalesce({name}, '{default}') AS {name}"
    for name, default in DEFAULT_ADVICE.items()
)

EXPORT_PERSONA_PLAYBOOK = f"""
WITH {DESCRIPTIONS_CTE}
SELECT run_key, segment, persona_key, coalesce(persona_name, persona_key) AS persona_name, customers,
       percentage, {_ADVICE_EXPRS}
FROM portraits"""
