-- Top 100 mapped users of customer 800000000 by metered units.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM usage_event WHERE customer_id = 800000000),
per AS (
    SELECT e.user_id, u.sub_unit_name, count(*) AS request_count,
           coalesce(sum(e.metered_units), 0) AS metered_units
    FROM ev e JOIN app_user u ON u.user_id = e.user_id AND u.sub_unit_name IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (ORDER BY metered_units DESC, user_id) AS consumption_rank,
           sum(metered_units) OVER (ORDER BY metered_units DESC, user_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(metered_units) OVER () AS total
    FROM per
)
SELECT consumption_rank, user_id, sub_unit_name, request_count, metered_units,
       sign(metered_units) * floor((2 * 10 * abs(metered_units) + request_count)
                                   / (2 * request_count)) / 10.0 AS units_per_request,
       CASE WHEN total = 0 THEN NULL
            ELSE sign(running) * sign(total) * floor((2 * 1000 * abs(running) + abs(total))
                                                     / (2 * abs(total))) / 10.0 END AS cumulative_pct
FROM r WHERE consumption_rank <= 100
