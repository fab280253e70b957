-- Decile calibration of stored scores on the scoreable holdout.
WITH j AS (
    SELECT s.entity_id, s.score, l.y_holdout
    FROM @stored_scores@ s JOIN @out_of_time_labels@ l USING (entity_id)
    WHERE s.score IS NOT NULL AND l.holdout_eligibility = 'scoreable'
),
d AS (SELECT *, ntile(10) OVER (ORDER BY score DESC, entity_id) AS score_decile FROM j),
a AS (SELECT score_decile, count(*) AS n, avg(score) AS mp, avg(CAST(y_holdout AS DOUBLE)) AS obs,
             sum(y_holdout) AS pos FROM d GROUP BY 1)
SELECT CAST(score_decile AS INTEGER) AS score_decile, n,
       sign(mp) * floor(abs(mp) * 10000 + 0.5) / 10000 AS mean_predicted,
       sign(obs) * floor(abs(obs) * 10000 + 0.5) / 10000 AS observed_rate,
       CASE WHEN pos > 0 THEN floor(mp / obs * 100 + 0.5) / 100 END AS over_prediction_factor
FROM a
