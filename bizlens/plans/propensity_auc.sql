-- Exact AUC (ties half) of stored scores against scoreable holdout labels.
WITH j AS (
    SELECT s.entity_id, s.score, l.y_holdout
    FROM @stored_scores@ s JOIN @out_of_time_labels@ l USING (entity_id)
    WHERE s.score IS NOT NULL AND l.holdout_eligibility = 'scoreable'
),
pairs AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
    FROM j p JOIN j n ON p.y_holdout = 1 AND n.y_holdout = 0
),
c AS (SELECT count(*) AS n_scored, count(*) FILTER (WHERE y_holdout = 1) AS n_positive,
             count(*) FILTER (WHERE y_holdout = 0) AS n_negative FROM j)
SELECT n_scored, n_positive, n_negative,
       CASE WHEN n_positive = 0 OR n_negative = 0 THEN NULL
            ELSE w / (n_positive * n_negative) END AS auc
FROM c CROSS JOIN pairs
