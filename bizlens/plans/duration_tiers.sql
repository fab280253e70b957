-- Tiers cut at the terciles of all durations since 2019-01-01.
WITH d AS (SELECT * FROM @status_durations@),
cuts AS (SELECT quantile_cont(duration_days, 1.0 / 3) AS cut_1,
                quantile_cont(duration_days, 2.0 / 3) AS cut_2 FROM d),
m AS (SELECT status_type_id, quantile_cont(duration_days, 0.5) AS median_days FROM d GROUP BY 1)
SELECT status_type_id, median_days, cut_1, cut_2,
       CASE WHEN median_days <= cut_1 THEN 'short' WHEN median_days <= cut_2 THEN 'medium'
            ELSE 'long' END AS tier
FROM m CROSS JOIN cuts
