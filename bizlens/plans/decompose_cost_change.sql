-- Price and volume before and after 2024-03-04 13:00 per service, and a fixed-mix total.
WITH t AS (
    SELECT * FROM @priced_transactions@
    WHERE event_ts < TIMESTAMP '2024-04-29 00:00:00'
),
per AS (
    SELECT service_key,
           count(*) FILTER (WHERE event_ts < TIMESTAMP '2024-03-04 13:00:00') AS tx_before,
           count(*) FILTER (WHERE event_ts >= TIMESTAMP '2024-03-04 13:00:00') AS tx_after,
           sum(metered_units) FILTER (WHERE event_ts < TIMESTAMP '2024-03-04 13:00:00') AS u_b,
           sum(metered_units) FILTER (WHERE event_ts >= TIMESTAMP '2024-03-04 13:00:00') AS u_a,
           sum(charged_amount) FILTER (WHERE event_ts < TIMESTAMP '2024-03-04 13:00:00') AS c_b,
           sum(charged_amount) FILTER (WHERE event_ts >= TIMESTAMP '2024-03-04 13:00:00') AS c_a
    FROM t GROUP BY service_key
),
both_ AS (
    SELECT *, CAST(c_b AS DOUBLE) / nullif(CAST(u_b AS DOUBLE), 0) AS price_before,
           CAST(c_a AS DOUBLE) / nullif(CAST(u_a AS DOUBLE), 0) AS price_after
    FROM per WHERE tx_before > 0 AND tx_after > 0
)
SELECT service_key, tx_before, tx_after, price_before, price_after,
       CAST(u_b AS DOUBLE) / tx_before AS units_per_tx_before,
       CAST(u_a AS DOUBLE) / tx_after AS units_per_tx_after,
       100.0 * (price_after / price_before - 1) AS price_change_pct
FROM both_
UNION ALL
SELECT 'ALL', sum(tx_before), sum(tx_after),
       CAST(sum(c_b) AS DOUBLE) / CAST(sum(u_b) AS DOUBLE),
       CAST(sum(c_a) AS DOUBLE) / CAST(sum(u_a) AS DOUBLE),
       CAST(sum(u_b) AS DOUBLE) / sum(tx_before), CAST(sum(u_a) AS DOUBLE) / sum(tx_after),
       100.0 * (sum(price_after * u_b) / sum(price_before * u_b) - 1)
FROM both_ HAVING count(*) > 0
