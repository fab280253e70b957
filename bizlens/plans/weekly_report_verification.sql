-- Monday findings for the week of 2024-04-22: metric drift, default changes, unpriced services.
WITH drift AS (SELECT * FROM @weekly_metric_drift@),
changes AS (SELECT * FROM @default_changes@ WHERE week_start = DATE '2024-04-22'),
ev AS (
    SELECT DISTINCT ON (event_id) event_id, event_ts, product_key FROM usage_event
    WHERE event_ts >= TIMESTAMP '2024-04-22 00:00:00'
),
unpriced AS (
    SELECT DISTINCT product_key AS service_key FROM ev e
    WHERE NOT EXISTS (
        SELECT 1 FROM price_list p
        WHERE p.service_key = e.product_key AND CAST(p.valid_from AS TIMESTAMP) <= e.event_ts
          AND e.event_ts <= CAST(coalesce(p.valid_to, DATE '2024-06-30') AS TIMESTAMP))
)
SELECT 'metric_drift' AS check_name, metric_key AS subject, verdict,
       verdict <> 'NO BASELINE' AS verifiable
FROM drift
UNION ALL
SELECT 'default_change', product_key, CASE WHEN changed THEN 'CHANGED' ELSE 'OK' END,
       changed IS NOT NULL
FROM changes
UNION ALL
SELECT 'unpriced', service_key, 'INVESTIGATE', true FROM unpriced
