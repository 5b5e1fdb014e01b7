"""DuckDB reference SQL for the exact evaluation queries."""

from segmill.queries.inputs_sql import SEGMENTS_CTE

_DISPERSION_CTE = f"""{SEGMENTS_CTE},
shapes AS (
    SELECT run_key, segment, customers, cx, cy, avg(sqrt(pow(x - cx, 2) + pow(y - cy, 2))) AS scatter,
           customers * (var_pop(x) + var_pop(y)) AS within_ss
    FROM members JOIN segments USING (run_key, segment) GROUP BY run_key, segment, customers, cx, cy),
runs AS (
    SELECT run_key, count(*) AS n, count(DISTINCT segment)::INT AS k, avg(x) AS run_x, avg(y) AS run_y,
           count(DISTINCT nullif(segment, -1)) >= 2 AND n > k AS comparable
    FROM members GROUP BY run_key)"""

_AGREEMENTS_CTE = """
labeled AS (SELECT DISTINCT * FROM run_labels),
shared AS (
    SELECT a.run_key AS run_a, b.run_key AS run_b,
           count(*) OVER (PARTITION BY run_a, run_b, a.segment) - 1 AS with_in_a,
           count(*) OVER (PARTITION BY run_a, run_b, b.segment) - 1 AS with_in_b,
           count(*) OVER (PARTITION BY run_a, run_b, a.segment, b.segment) - 1 AS with_in_both
    FROM labeled a JOIN labeled b ON a.customer_id = b.customer_id AND a.run_key < b.run_key),
agreements AS (
    SELECT run_a, run_b, count(*) AS shared_customers, sum(with_in_a) AS a, sum(with_in_b) AS b,
           sum(with_in_both) AS c, count(*)::HUGEINT * (count(*) - 1) AS t,
           coalesce(2 * (c * t - a * b) / nullif((a + b) * t - 2 * a * b, 0), 1) AS ari
    FROM shared GROUP BY run_a, run_b)"""

SILHOUETTE_EXACT = f"""
WITH {_DISPERSION_CTE},
sums AS (
    SELECT run_key, p.customer_id, p.segment = q.segment AS own, count(*) AS size,
           sum(sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y))) AS total
    FROM members p JOIN members q USING (run_key) GROUP BY run_key, p.customer_id, p.segment, q.segment),
scores AS (
    SELECT run_key, max(total / nullif(size - 1, 0)) FILTER (own) AS a,
           min(total / size) FILTER (NOT own) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM sums GROUP BY run_key, customer_id)
SELECT run_key, avg(score) FILTER (comparable) AS silhouette,
       CASE WHEN silhouette >= 0.7 THEN 'strong' WHEN silhouette >= 0.5 THEN 'reasonable'
            WHEN silhouette >= 0.25 THEN 'weak' WHEN silhouette IS NOT NULL THEN 'poor' END AS quality
FROM scores JOIN runs USING (run_key) GROUP BY run_key"""

SILHOUETTE_BY_CENTERS = f"""
WITH {SEGMENTS_CTE},
apart AS (
    SELECT customer_id, m.segment, s.segment AS other, sqrt(pow(x - cx, 2) + pow(y - cy, 2)) AS distance
    FROM active_members m JOIN segments s USING (run_key) WHERE m.segment >= 0 AND s.segment >= 0)
SELECT customer_id, segment, max(distance) FILTER (other = segment) AS own_distance,
       first(other ORDER BY distance, other) FILTER (other <> segment) AS next_segment,
       min(distance) FILTER (other <> segment) AS next_distance,
       (next_distance - own_distance) / coalesce(nullif(greatest(next_distance, own_distance), 0), 1) AS fit
FROM apart GROUP BY customer_id, segment"""

CALINSKI_HARABASZ_SCORES = f"""
WITH {_DISPERSION_CTE},
spreads AS (
    SELECT run_key, n, k, comparable, sum(within_ss) AS within_ss,
           sum(customers * (pow(cx - run_x, 2) + pow(cy - run_y, 2))) AS between_ss
    FROM shapes JOIN runs USING (run_key) GROUP BY ALL)
SELECT run_key, n, k, within_ss, if(k = 1, 0, between_ss) AS between_ss,
       CASE WHEN NOT comparable THEN NULL WHEN within_ss = 0 THEN 1
            ELSE (between_ss / (k - 1)) / (within_ss / (n - k)) END AS calinski_harabasz
FROM spreads"""

DAVIES_BOULDIN_SCORES = f"""
WITH {_DISPERSION_CTE},
worst AS (
    SELECT run_key, a.segment, a.scatter, b.segment AS rival_segment,
           coalesce((a.scatter + b.scatter) / nullif(sqrt(pow(a.cx - b.cx, 2) + pow(a.cy - b.cy, 2)), 0), 0)
               AS worst_ratio
    FROM shapes a JOIN shapes b USING (run_key) JOIN runs USING (run_key)
    WHERE comparable AND a.segment <> b.segment
    QUALIFY row_number() OVER (PARTITION BY run_key, a.segment ORDER BY worst_ratio DESC, b.segment) = 1)
SELECT *, avg(worst_ratio) OVER (PARTITION BY run_key) AS davies_bouldin FROM worst"""

RUN_AGREEMENT = f"""
WITH {_AGREEMENTS_CTE}
SELECT run_a, run_b, shared_customers, round(ari, 8) AS ari FROM agreements"""

STORED_RUN_STABILITY = f"""
WITH {_AGREEMENTS_CTE},
repeats AS (SELECT run_key, n_clusters FROM past_runs WHERE algorithm = 'kmeans' AND n_clusters IS NOT NULL),
alike AS (
    SELECT one.n_clusters, ari FROM agreements
    JOIN repeats one ON one.run_key = run_a
    JOIN repeats other ON other.run_key = run_b AND other.n_clusters = one.n_clusters)
SELECT n_clusters, runs, count(ari)::INT AS pairs,
       coalesce(round(avg(ari), 8), 0) AS mean_ari, coalesce(round(min(ari), 8), 0) AS min_ari,
       coalesce(round(max(ari), 8), 0) AS max_ari, coalesce(round(stddev_pop(ari), 8), 0) AS std_ari,
       CASE WHEN mean_ari >= 0.9 THEN 'highly_stable' WHEN mean_ari >= 0.75 THEN 'mostly_stable'
            ELSE 'unstable' END AS verdict
FROM (SELECT n_clusters, count(*)::INT AS runs FROM repeats GROUP BY ALL) LEFT JOIN alike USING (n_clusters)
GROUP BY n_clusters, runs"""
