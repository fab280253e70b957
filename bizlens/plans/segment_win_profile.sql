-- Holdout conversion and share of wins per legal form.
WITH j AS (
    SELECT e.legal_form_code, l.y_holdout
    FROM @out_of_time_labels@ l JOIN register_entity e USING (entity_id)
    WHERE l.holdout_eligibility = 'scoreable'
),
p AS (SELECT legal_form_code, count(*) AS n_scoreable, sum(y_holdout) AS wins FROM j GROUP BY 1),
t AS (SELECT sum(wins) AS total FROM p)
SELECT legal_form_code, n_scoreable, wins,
       floor((2 * 10000 * wins + n_scoreable) / (2 * n_scoreable)) / 100.0 AS conversion_rate_pct,
       CASE WHEN total = 0 THEN NULL ELSE floor((2 * 10000 * wins + total) / (2 * total)) / 100.0 END
           AS share_of_wins_pct
FROM p CROSS JOIN t
