-- Events from 2024-01-01 that no price-list interval covers (open ends run to 2024-06-30).
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, event_ts, product_key FROM usage_event
    WHERE event_ts >= TIMESTAMP '2024-01-01 00:00:00'
)
SELECT product_key AS service_key, min(event_ts) AS first_charged, max(event_ts) AS last_charged,
       count(*) AS tx_count
FROM ev e
WHERE NOT EXISTS (
    SELECT 1 FROM price_list p
    WHERE p.service_key = e.product_key AND CAST(p.valid_from AS TIMESTAMP) <= e.event_ts
      AND e.event_ts <= CAST(coalesce(p.valid_to, DATE '2024-06-30') AS TIMESTAMP))
GROUP BY product_key
