"""DuckDB SQL equivalents of the data quality queries."""

from segmill.queries.inputs_sql import CUSTOMERS_CTE, REQUESTS_CTE

COLUMN_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS non_null,
           count(*) - count({name}) AS missing, count(DISTINCT {name}) AS distinct_values
    FROM shoppers"""
    for name, data_type in {
        "customer_id": "bigint",
        "mall_id": "bigint",
        "genre": "string",
        "age": "int",
        "annual_income": "double",
        "spending_score": "int",
        "notes": "string",
    }.items()
)

REMOVE_DUPLICATE_CUSTOMERS = (
    "SELECT *, count(*) - 1 AS removed_copies FROM shoppers GROUP BY ALL"
)

REQUEST_RANGE_CHECK = f"""
WITH {REQUESTS_CTE}
SELECT request_id, mall_id, problems FROM requests WHERE len(problems) > 0"""

LABEL_ALIGNMENT_AUDIT = f"""
WITH {CUSTOMERS_CTE},
runs AS (SELECT run_key FROM past_runs UNION SELECT run_key FROM run_labels)
SELECT run_key, run_key IN (SELECT run_key FROM past_runs) AS registered,
       count(l.customer_id) - count(DISTINCT l.customer_id) AS repeated_labels,
       count(DISTINCT c.customer_id) AS "matched",
       (SELECT count(*) FROM customers) - count(DISTINCT c.customer_id) AS unlabeled,
       count(DISTINCT l.customer_id) - count(DISTINCT c.customer_id) AS unknown_customers,
       count(DISTINCT c.customer_id) = (SELECT count(*) FROM customers) AND unknown_customers = 0 AS aligned
FROM runs LEFT JOIN run_labels l USING (run_key) LEFT JOIN customers c ON c.customer_id = l.customer_id
GROUP BY run_key"""

VALIDATE_CONFIGS = f"""
WITH {CUSTOMERS_CTE},
configs AS (
    SELECT *, regexp_replace(lower(algorithm), '[-_ ]', '', 'g') AS plain,
           if(plain IN ('kmeans', 'agglomerative', 'dbscan', 'gmm'), plain, NULL) AS family
    FROM candidate_configs, (SELECT count(*) AS n FROM customers))
SELECT config_id, family AS algorithm_key,
       CASE WHEN family IS NULL THEN 'unknown_algorithm'
            WHEN family <> 'dbscan' AND n_clusters < 2 THEN 'too_few_clusters'
            WHEN family <> 'dbscan' AND coalesce(n_clusters, 5) >= n THEN 'too_many_clusters'
            WHEN family = 'agglomerative' AND linkage NOT IN ('ward', 'complete', 'average', 'single')
                THEN 'bad_linkage'
            WHEN family IN ('agglomerative', 'dbscan') AND metric NOT IN ('euclidean', 'manhattan')
                THEN 'bad_metric'
            WHEN family = 'agglomerative' AND coalesce(linkage, 'ward') = 'ward' AND metric <> 'euclidean'
                THEN 'bad_metric'
            WHEN family = 'dbscan' AND eps <= 0 THEN 'bad_eps'
            WHEN family = 'dbscan' AND min_samples < 1 THEN 'bad_min_samples'
            WHEN family = 'gmm' AND covariance_type NOT IN ('full', 'tied', 'diag', 'spherical')
                THEN 'bad_covariance' END AS problem,
       greatest(2, least(10, n // 5))::INT AS max_k
FROM configs"""
