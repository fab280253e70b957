-- Most common setting per product and week and whether it changed from the week before.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM usage_event),
c AS (
    SELECT product_key, CAST(date_trunc('week', event_ts) AS DATE) AS week_start, setting_value,
           count(*) AS n
    FROM ev GROUP BY 1, 2, 3
),
m AS (
    SELECT product_key, week_start, sum(n) AS events,
           arg_min(setting_value, (-n, setting_value)) AS mode_setting,
           max(n) AS mode_n
    FROM c GROUP BY 1, 2
),
l AS (
    SELECT *, lag(mode_setting) OVER (PARTITION BY product_key ORDER BY week_start) AS prev_mode,
           row_number() OVER (PARTITION BY product_key ORDER BY week_start) AS rn
    FROM m
)
SELECT product_key, week_start, events, mode_setting, CAST(mode_n AS DOUBLE) / events AS mode_share,
       prev_mode,
       CASE WHEN rn = 1 THEN NULL ELSE prev_mode IS DISTINCT FROM mode_setting END AS changed
FROM l
