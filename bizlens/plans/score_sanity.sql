-- Stored score distribution of known customers against everyone else.
WITH j AS (
    SELECT s.score, CASE WHEN l.y_train = 1 THEN 'customer' ELSE 'non_customer' END AS "group"
    FROM @stored_scores@ s JOIN @out_of_time_labels@ l USING (entity_id)
    WHERE s.score IS NOT NULL
)
SELECT "group", count(*) AS n, avg(score) AS mean_score, quantile_cont(score, 0.1) AS p10,
       quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.9) AS p90
FROM j GROUP BY 1
