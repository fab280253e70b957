-- Transactions from 2024-01-01 with positive units and a known charge, one per event.
SELECT DISTINCT ON (event_id) event_id, event_ts, product_key AS service_key, metered_units,
       charged_amount, CAST(charged_amount AS DOUBLE) / CAST(metered_units AS DOUBLE) AS price
FROM usage_event
WHERE event_ts >= TIMESTAMP '2024-01-01 00:00:00' AND metered_units > 0
  AND charged_amount IS NOT NULL
