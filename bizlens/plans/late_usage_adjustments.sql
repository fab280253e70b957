-- Usage that reached the log at or after 08:00 on the Monday after its week.
WITH ev AS (
    SELECT DISTINCT ON (event_id) CAST(date_trunc('week', event_ts) AS DATE) AS week_start, ingest_ts, customer_id,
           product_key, billable_units FROM usage_event
),
f AS (SELECT *, ingest_ts >= CAST(week_start + 7 AS TIMESTAMP) + INTERVAL 8 HOUR AS late FROM ev),
a AS (
    SELECT week_start, customer_id, product_key,
           coalesce(sum(billable_units) FILTER (WHERE NOT late), 0) AS reported_units,
           count(*) FILTER (WHERE late) AS late_requests,
           coalesce(sum(billable_units) FILTER (WHERE late), 0) AS late_units
    FROM f GROUP BY ALL
)
SELECT week_start, customer_id, product_key, CAST(reported_units AS BIGINT) AS reported_units, late_requests,
       CAST(late_units AS BIGINT) AS late_units,
       CASE WHEN reported_units + late_units <> 0
            THEN CAST(floor((2000 * late_units + reported_units + late_units)::DOUBLE
                            / (2 * (reported_units + late_units))) AS DOUBLE) / 10 END AS understated_pct
FROM a WHERE late_requests > 0
