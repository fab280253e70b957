-- Billed amounts beside the price list per month, customer and service (open prices run to 2024-06-30).
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, event_ts, customer_id, product_key, metered_units, charged_amount FROM usage_event
),
p AS (
    SELECT e.*, (SELECT q.unit_price FROM price_list q
                 WHERE q.service_key = e.product_key AND CAST(q.valid_from AS TIMESTAMP) <= e.event_ts
                   AND e.event_ts <= CAST(coalesce(q.valid_to, DATE '2024-06-30') AS TIMESTAMP)
                 ORDER BY q.valid_from DESC, q.unit_price LIMIT 1) AS list_price
    FROM ev e
),
s AS (
    SELECT CAST(date_trunc('month', event_ts) AS DATE) AS period, customer_id, product_key AS service_key, count(*) AS events,
           coalesce(sum(charged_amount) FILTER (WHERE list_price IS NOT NULL AND metered_units IS NOT NULL), 0) AS charged_amount,
           coalesce(sum(metered_units * CAST(list_price AS DECIMAL(28, 6))) FILTER (WHERE charged_amount IS NOT NULL), 0)
               AS list_amount,
           coalesce(sum(charged_amount) FILTER (WHERE list_price IS NULL), 0) AS unpriced_amount
    FROM p GROUP BY 1, 2, 3
)
SELECT period, customer_id, service_key, events, CAST(charged_amount AS DECIMAL(28, 6)) AS charged_amount,
       CAST(list_amount AS DECIMAL(28, 6)) AS list_amount,
       CAST(charged_amount - list_amount AS DECIMAL(28, 6)) AS difference,
       CAST(unpriced_amount AS DECIMAL(28, 6)) AS unpriced_amount
FROM s
