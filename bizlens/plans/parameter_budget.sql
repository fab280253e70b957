-- Parameter budget at ten events per parameter, for a 22-parameter model.
WITH a AS (
    SELECT count(*) FILTER (WHERE is_converted = 1) AS positive_events, count(*) AS total_rows
    FROM @propensity_feature_build@
)
SELECT positive_events, total_rows,
       CASE WHEN total_rows = 0 THEN NULL
            ELSE floor((2 * 100000 * positive_events + total_rows) / (2 * total_rows)) / 1000.0
       END AS base_rate_pct,
       CAST(floor(positive_events / 10) AS BIGINT) AS max_defensible_params,
       floor((2 * 10 * positive_events + 22) / (2 * 22)) / 10.0 AS events_per_parameter
FROM a
