"""DuckDB SQL equivalents of the segment queries."""

from segmill.queries.inputs_sql import BAND_EXPRS, MEMBERS_CTE, POINTS_CTE, SEGMENTS_CTE

_FEATURES = {"age": "age", "income": "annual_income", "spending": "spending_score"}
_STATISTICS = {
    "mean": "avg",
    "median": "median",
    "min": "min",
    "max": "max",
    "std": "stddev_samp",
}

# Non-noise segments with their persona, formatted statistics, summary and characteristics.
DESCRIPTIONS_CTE = f"""{SEGMENTS_CTE},
portraits AS (
    SELECT *, coalesce(top_genre, 'Unknown') AS genre,
           [coalesce(printf('%.1f', round_even(10 * figure, 0) / 10), 'nan')
            FOR figure IN [percentage, age_mean, income_mean, spending_mean]] AS shown,
           printf('%d customers (%s%% of total), avg age %s, avg income $%sk, avg spending score %s, '
                  || 'predominantly %s.', customers, shown[1], shown[2], shown[3], shown[4], genre)
               AS summary,
           [CASE WHEN income_mean > 70 THEN 'high' WHEN income_mean < 40 THEN 'low'
                 ELSE 'moderate' END || ' income',
            CASE WHEN spending_mean > 70 THEN 'high' WHEN spending_mean < 35 THEN 'low'
                 ELSE 'moderate' END || ' spending',
            CASE WHEN age_mean < 30 THEN 'younger' WHEN age_mean > 40 THEN 'older'
                 ELSE 'middle-aged' END || ' demographic']
           || if(genre IN ('', 'Unknown'), [], ['majority ' || lower(genre)]) AS characteristics
    FROM named WHERE segment >= 0)"""

SEGMENT_CENTERS = f"""
WITH {SEGMENTS_CTE},
asked AS (SELECT run_key, unnest(range(n_clusters))::INT AS segment FROM past_runs)
SELECT run_key, segment, coalesce(customers, 0) AS members, cx AS z_income, cy AS z_spending,
       center_income, center_spending
FROM segments FULL JOIN asked USING (run_key, segment) WHERE segment >= 0"""

SEGMENT_PERSONAS = f"""
WITH {SEGMENTS_CTE}
SELECT run_key, segment, center_income, center_spending, income_q1, income_q3, spending_q1, spending_q3,
       income_band, spending_band, persona_key
FROM named WHERE segment >= 0"""

PERSONAS_FROM_CENTERS = f"""
WITH {SEGMENTS_CTE},
limits AS (
    SELECT run_key, segment, center_income, center_spending,
           quantile_cont(center_income, 0.25) OVER run AS income_q1,
           quantile_cont(center_income, 0.75) OVER run AS income_q3,
           quantile_cont(center_spending, 0.25) OVER run AS spending_q1,
           quantile_cont(center_spending, 0.75) OVER run AS spending_q3
    FROM figures WHERE segment >= 0 WINDOW run AS (PARTITION BY run_key))
SELECT run_key, segment, income_band, spending_band, coalesce(persona_key, 'mainstream') AS persona_key
FROM (SELECT *, {BAND_EXPRS} FROM limits) LEFT JOIN persona_rules USING (income_band, spending_band)"""

CUSTOMER_PERSONAS = f"""
WITH {POINTS_CTE},
own AS (SELECT *, annual_income AS center_income, spending_score AS center_spending FROM customers),
classified AS (
    SELECT customer_id, income_band, spending_band, coalesce(persona_key, 'mainstream') AS persona_key
    FROM (SELECT *, {BAND_EXPRS} FROM own, quartiles) LEFT JOIN persona_rules USING (income_band, spending_band))
SELECT classified.*, persona_name FROM classified LEFT JOIN persona_catalog USING (persona_key)"""

PERSONA_PROFILES = f"WITH {DESCRIPTIONS_CTE} SELECT run_key, segment, summary, characteristics FROM portraits"

_PROFILE_STAT_EXPRS = ", ".join(
    f"round_even({agg_func}({feature})::DECIMAL(38, 10) * 100, 0)::DOUBLE / 100 AS {prefix}_{stat_name}"
    for prefix, feature in _FEATURES.items()
    for stat_name, agg_func in _STATISTICS.items()
)

SEGMENT_PROFILES = f"""
WITH {SEGMENTS_CTE}
SELECT run_key, segment, customers, percentage, {_PROFILE_STAT_EXPRS}, top_genre
FROM members JOIN segments USING (run_key, segment) GROUP BY ALL"""

SEGMENT_AVERAGES = f"""
WITH {SEGMENTS_CTE}
SELECT run_key, segment, customers, age_mean, income_mean, spending_mean, top_genre FROM segments"""

SEGMENT_SIZES = f"""
WITH {SEGMENTS_CTE}
SELECT run_key, segment, coalesce(persona_name, 'Segment ' || segment) AS display_name, customers,
       row_number() OVER (PARTITION BY run_key ORDER BY customers DESC, segment)::INT AS size_rank
FROM named WHERE segment >= 0
UNION ALL
SELECT run_key, segment, 'Noise', customers, NULL FROM segments WHERE segment = -1"""

_DELTA_EXPRS = ", ".join(
    f"""round_even((avg({feature}) - any_value({prefix}_mean))
                   / coalesce(nullif(any_value({prefix}_deviation), 0), 1), 3) AS {prefix}_delta"""
    for prefix, feature in _FEATURES.items()
)

SEGMENT_VS_OVERALL = f"""
WITH {MEMBERS_CTE},
overall AS (
    SELECT run_key, avg(age) AS age_mean, stddev_pop(age) AS age_deviation,
           avg(annual_income) AS income_mean, stddev_pop(annual_income) AS income_deviation,
           avg(spending_score) AS spending_mean, stddev_pop(spending_score) AS spending_deviation
    FROM members GROUP BY run_key)
SELECT run_key, segment, {_DELTA_EXPRS} FROM members JOIN overall USING (run_key) GROUP BY run_key, segment"""

# Metric values for the generated findings, without the message text.
FINDING_FIGURES = f"""
WITH {SEGMENTS_CTE},
contest AS (
    SELECT run_key, segment,
           unnest(['largest', 'highest_spending', 'highest_income', 'widest_spread', 'strongest_combined'])
               AS insight,
           unnest([customers, round_even(spending_mean, 2), round_even(income_mean, 2),
                   round_even(income_std, 2), if(segment >= 0, center_income + center_spending, NULL)])
               AS figure
    FROM segments),
found AS (
    (SELECT DISTINCT ON (run_key, insight) run_key, insight, segment, figure FROM contest
     ORDER BY figure DESC, segment)
    UNION ALL
    SELECT run_key, 'correlation', NULL, corr(annual_income, spending_score) FROM members GROUP BY run_key)
SELECT * FROM found WHERE isfinite(figure) AND run_key IN (SELECT run_key FROM members WHERE segment >= 0)"""

EXECUTIVE_OVERVIEW = f"""
WITH {SEGMENTS_CTE},
totals AS (
    SELECT run_key, count(*) AS customers, count(DISTINCT nullif(segment, -1))::INT AS segments,
           count(*) FILTER (segment = -1) AS noise_points, avg(annual_income) AS avg_income,
           avg(spending_score) AS avg_spending
    FROM members GROUP BY run_key),
largest AS (
    SELECT DISTINCT ON (run_key) run_key, segment AS largest_segment, percentage AS largest_percentage
    FROM segments WHERE segment >= 0 ORDER BY customers DESC, segment),
valuable AS (
    SELECT DISTINCT ON (run_key) run_key, segment AS value_segment, center_income AS value_income,
           center_spending AS value_spending
    FROM segments WHERE segment >= 0
    ORDER BY if(income_band = 'high' AND spending_band = 'high', segment, NULL) NULLS LAST,
             center_income + center_spending DESC, segment)
SELECT * FROM totals JOIN largest USING (run_key) JOIN valuable USING (run_key)"""
