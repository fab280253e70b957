-- Disagreement of the claimed service key with the metered one, per service.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM usage_event)
SELECT product_key AS service_key, count(*) AS events,
       count(*) FILTER (WHERE claimed_service_key IS DISTINCT FROM product_key) AS disagreements,
       count(*) FILTER (WHERE claimed_service_key IS NULL) AS null_claims,
       floor((2 * 10000 * count(*) FILTER (WHERE claimed_service_key IS DISTINCT FROM product_key)
              + count(*)) / (2 * count(*))) / 100.0 AS disagreement_pct
FROM ev GROUP BY product_key
