-- Consumption in the week of 2024-04-15 per customer and product beside the week before.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM usage_event
    WHERE event_ts >= TIMESTAMP '2024-04-08' AND event_ts < TIMESTAMP '2024-04-22'
),
a AS (
    SELECT customer_id, product_key,
           count(*) FILTER (WHERE event_ts >= TIMESTAMP '2024-04-15') AS request_count,
           sum(billable_units) FILTER (WHERE event_ts >= TIMESTAMP '2024-04-15') AS billable_units,
           sum(billable_units) FILTER (WHERE event_ts < TIMESTAMP '2024-04-15') AS billable_units_prev
    FROM ev GROUP BY 1, 2
)
SELECT DATE '2024-04-15' AS week_start, customer_id, product_key, request_count,
       billable_units, billable_units_prev,
       CASE WHEN billable_units_prev IS NULL OR billable_units_prev = 0 THEN NULL
            ELSE sign(billable_units - billable_units_prev) * sign(billable_units_prev)
                 * floor((2 * 1000 * abs(billable_units - billable_units_prev)
                          + abs(billable_units_prev)) / (2 * abs(billable_units_prev))) / 10.0
       END AS pct_change
FROM a WHERE request_count > 0
