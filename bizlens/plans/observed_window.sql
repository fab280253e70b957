-- True first and last use per customer and product against an assumed start of 2024-02-01.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM usage_event),
a AS (
    SELECT customer_id, product_key, min(event_ts) AS first_event_ts,
           max(event_ts) AS last_event_ts, count(*) AS events,
           sum(billable_units) AS billable_units,
           coalesce(sum(billable_units) FILTER (WHERE event_ts < TIMESTAMP '2024-02-01'), 0)
               AS units_before_assumed_start
    FROM ev GROUP BY 1, 2
)
SELECT *, CASE WHEN billable_units = 0 THEN NULL
               ELSE sign(units_before_assumed_start) * sign(billable_units)
                    * floor((2 * 1000 * abs(units_before_assumed_start) + abs(billable_units))
                            / (2 * abs(billable_units))) / 10.0 END AS pct_omitted,
       CAST(CAST(first_event_ts AS DATE) - DATE '2024-02-01' AS INTEGER) AS start_error_days
FROM a
