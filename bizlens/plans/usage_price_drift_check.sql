-- Hourly unit price and volume with step verdicts (min 5 transactions, tolerance 0.10).
WITH h AS (
    SELECT service_key, date_trunc('hour', event_ts) AS hour_start, count(*) AS tx_count,
           avg(price) AS unit_price, avg(CAST(metered_units AS DOUBLE)) AS units_per_tx
    FROM @priced_transactions@ GROUP BY 1, 2 HAVING count(*) >= 5
),
l AS (
    SELECT *, lag(unit_price) OVER w AS prev_p, lag(units_per_tx) OVER w AS prev_u
    FROM h WINDOW w AS (PARTITION BY service_key ORDER BY hour_start)
),
r AS (
    SELECT *, unit_price / nullif(prev_p, 0) AS price_ratio,
           units_per_tx / nullif(prev_u, 0) AS units_ratio
    FROM l
)
SELECT hour_start, service_key, tx_count,
       sign(unit_price) * floor(abs(unit_price) * 1e6 + 0.5) / 1e6 AS unit_price,
       sign(price_ratio) * floor(abs(price_ratio) * 1e4 + 0.5) / 1e4 AS price_ratio,
       sign(units_per_tx) * floor(abs(units_per_tx) * 10 + 0.5) / 10 AS units_per_tx,
       sign(units_ratio) * floor(abs(units_ratio) * 1e4 + 0.5) / 1e4 AS units_ratio,
       CASE WHEN prev_p IS NULL THEN 'no_baseline'
            WHEN abs(price_ratio - 1) > 0.10 AND abs(units_ratio - 1) > 0.10
                THEN 'CONFOUNDED_BOTH_MOVED'
            WHEN abs(price_ratio - 1) > 0.10 THEN 'PRICE_STEP'
            WHEN abs(units_ratio - 1) > 0.10 THEN 'VOLUME_STEP'
            ELSE 'stable' END AS verdict
FROM r
