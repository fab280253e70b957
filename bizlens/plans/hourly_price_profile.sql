-- Hourly price profile per service with the ratio to the previous hour.
WITH h AS (
    SELECT service_key, date_trunc('hour', event_ts) AS hour_start, count(*) AS tx_count,
           min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
           avg(CAST(metered_units AS DOUBLE)) AS units_per_tx, sum(charged_amount) AS total_charged
    FROM @priced_transactions@ GROUP BY 1, 2
)
SELECT hour_start, service_key, tx_count, min_price, max_price, mean_price, units_per_tx,
       total_charged,
       mean_price / nullif(lag(mean_price) OVER (PARTITION BY service_key ORDER BY hour_start), 0)
           AS price_ratio
FROM h
