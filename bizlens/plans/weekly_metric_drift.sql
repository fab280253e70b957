-- Week 2024-04-22 against each metric's history of week-over-week ratios (k = 3).
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM usage_event WHERE event_ts >= TIMESTAMP '2024-01-01'
),
w AS (
    SELECT product_key AS metric_key, CAST(date_trunc('week', event_ts) AS DATE) AS week_start,
           sum(billable_units) AS value
    FROM ev GROUP BY 1, 2
),
l AS (
    SELECT *, lag(value) OVER (PARTITION BY metric_key ORDER BY week_start) AS prev_value FROM w
),
r AS (SELECT *, CAST(value AS DOUBLE) / nullif(prev_value, 0) AS ratio FROM l),
s AS (
    SELECT *, avg(ratio) OVER (PARTITION BY metric_key) AS m,
           stddev_pop(ratio) OVER (PARTITION BY metric_key) AS sd,
           count(ratio) OVER (PARTITION BY metric_key) AS n_ratios
    FROM r
)
SELECT week_start, metric_key, prev_value, value,
       CASE WHEN floor(abs(ratio) * 1000 + 0.5) = 0 THEN 0.0
            ELSE sign(ratio) * floor(abs(ratio) * 1000 + 0.5) / 1000 END AS ratio,
       n_ratios,
       CASE WHEN prev_value IS NULL THEN 'NO BASELINE'
            WHEN sd > 0 AND abs(ratio - m) > 3 * sd THEN 'INVESTIGATE' ELSE 'OK' END AS verdict
FROM s WHERE week_start = DATE '2024-04-22' AND n_ratios > 0
