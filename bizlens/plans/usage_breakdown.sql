-- Usage of customer 800000000 overall, per sub-unit and per week.
WITH ev AS (
    SELECT e.*, coalesce(u.sub_unit_name, '(unmapped)') AS sub_unit,
           CAST(date_trunc('week', e.event_ts) AS DATE) AS week_start
    FROM (SELECT DISTINCT ON (event_id) * FROM usage_event WHERE customer_id = 800000000) e
    LEFT JOIN app_user u ON u.user_id = e.user_id
),
g AS (
    SELECT 'overall' AS level, NULL AS sub_unit, CAST(NULL AS DATE) AS week_start, count(*) AS events,
           count(DISTINCT user_id) AS users, coalesce(sum(metered_units), 0) AS metered_units
    FROM ev
    UNION ALL
    SELECT 'sub_unit', sub_unit, NULL, count(*), count(DISTINCT user_id),
           coalesce(sum(metered_units), 0) FROM ev GROUP BY sub_unit
    UNION ALL
    SELECT 'week', NULL, week_start, count(*), count(DISTINCT user_id),
           coalesce(sum(metered_units), 0) FROM ev GROUP BY week_start
),
t AS (SELECT metered_units AS total FROM g WHERE level = 'overall')
SELECT level, sub_unit, week_start, events, users, metered_units,
       CASE WHEN total = 0 THEN NULL
            ELSE sign(metered_units) * sign(total) * floor((2 * 10000 * abs(metered_units) + abs(total))
                                                           / (2 * abs(total))) / 100.0 END AS share_pct
FROM g CROSS JOIN t
