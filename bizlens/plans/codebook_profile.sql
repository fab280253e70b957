-- Usage profile of each status type since 2019-01-01.
WITH d AS (SELECT * FROM @status_durations@),
names AS (
    SELECT status_type_id, arg_min(status_type_name, (-n, status_type_name)) AS status_type_name
    FROM (SELECT status_type_id, status_type_name, count(*) AS n FROM d
          WHERE status_type_name IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
roles AS (
    SELECT status_type_id, arg_min(applied_by_role, (-n, applied_by_role)) AS dominant_role
    FROM (SELECT status_type_id, applied_by_role, count(*) AS n FROM d
          WHERE applied_by_role IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
base AS (
    SELECT status_type_id, count(*) AS record_count, count(DISTINCT applied_by_role) AS distinct_roles,
           quantile_cont(duration_days, 0.5) AS median_days,
           quantile_cont(duration_days, 0.9) AS p90_days
    FROM d GROUP BY 1
),
p AS (
    SELECT b.*, n.status_type_name, r.dominant_role,
           sum(record_count) OVER () AS total,
           sum(record_count) OVER (ORDER BY record_count DESC
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM base b LEFT JOIN names n USING (status_type_id) LEFT JOIN roles r USING (status_type_id)
)
SELECT status_type_id, status_type_name, record_count, distinct_roles, dominant_role,
       median_days, p90_days,
       floor((2 * 10000 * record_count + total) / (2 * total)) / 100.0 AS pct_of_all,
       floor((2 * 10000 * cum + total) / (2 * total)) / 100.0 AS cumulative_pct,
       CASE WHEN median_days <= 30 THEN 'short_hold' WHEN median_days <= 365 THEN 'reservation'
            ELSE 'long_term_assignment' END AS duration_tier
FROM p
