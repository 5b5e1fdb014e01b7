"""DuckDB reference SQL for the exploration queries."""

from segmill.queries.inputs_sql import CUSTOMERS_CTE, MEMBERS_CTE

_FEATURE_VALUES_CTE = """
numbered AS (SELECT *, row_number() OVER () AS row_id FROM shoppers),
cells AS (
    SELECT row_id, unnest(['age', 'annual_income', 'spending_score']) AS feature,
           unnest([age, annual_income, spending_score]) AS value
    FROM numbered)"""

BASE_KEY_FIGURES = f"""
WITH {CUSTOMERS_CTE}
SELECT count(*) AS customers, avg(age) AS avg_age, avg(annual_income) AS avg_income,
       avg(spending_score) AS avg_spending
FROM customers"""

GENRE_COMPOSITION = """
SELECT genre, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM shoppers WHERE genre IS NOT NULL GROUP BY genre"""

FEATURE_HISTOGRAMS = f"""
WITH {_FEATURE_VALUES_CTE},
ranges AS (
    SELECT feature, min(value) AS low, max(value) AS high FROM cells WHERE value IS NOT NULL GROUP BY ALL),
binned AS (
    SELECT feature, if(high = low, 0, least(19, floor(20 * (value - low) / (high - low))))::INT AS bin,
           count(*) AS customers
    FROM cells JOIN ranges USING (feature) WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, bin, low + bin * (high - low) / 20 AS lower_edge,
       low + (bin + 1) * (high - low) / 20 AS upper_edge, coalesce(customers, 0) AS customers
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)"""

FEATURE_CORRELATIONS = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS row_count,
       round_even(nullif(corr(a.value, b.value), 'nan'::DOUBLE), 2) AS correlation
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL"""

SEGMENT_CUSTOMER_SEARCH = f"""
WITH {MEMBERS_CTE},
largest AS (
    SELECT segment FROM active_members WHERE segment >= 0
    GROUP BY segment ORDER BY count(*) DESC, segment LIMIT 1)
SELECT search_text, customer_id, segment, genre, age, annual_income, spending_score
FROM active_members JOIN largest USING (segment), unnest(['77', 'FEM', '.5', 'MÄNN']) AS texts(search_text)
WHERE list_bool_or([contains(lower(field), lower(search_text)) FOR field
                    IN [customer_id::TEXT, genre, age::TEXT, annual_income::TEXT, spending_score::TEXT]])"""
