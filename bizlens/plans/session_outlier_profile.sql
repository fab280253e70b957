-- Sessions (30-minute gaps) of the 20 heaviest mapped users of customer 800000000.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM usage_event WHERE customer_id = 800000000),
top AS (SELECT user_id FROM @heavy_users@ WHERE consumption_rank <= 20),
s AS (
    SELECT e.user_id, e.event_ts, e.event_id, e.metered_units,
           CASE WHEN lag(e.event_ts) OVER w IS NULL
                  OR e.event_ts - lag(e.event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
    FROM ev e WHERE e.user_id IN (SELECT user_id FROM top)
    WINDOW w AS (PARTITION BY e.user_id ORDER BY e.event_ts, e.event_id)
),
n AS (
    SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM s
),
a AS (
    SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
           count(*) AS requests, coalesce(sum(metered_units), 0) AS metered_units
    FROM n GROUP BY user_id, sid
)
SELECT *, sign(metered_units) * floor((2 * 10 * abs(metered_units) + requests) / (2 * requests)) / 10.0
          AS units_per_request
FROM a
