-- Holdout power: counts, training base rate and the verdict at 50 events.
WITH l AS (SELECT * FROM @out_of_time_labels@),
a AS (
    SELECT count(*) AS n_rows, coalesce(sum(y_train), 0) AS train_positives,
           coalesce(sum(CASE WHEN holdout_eligibility = 'scoreable' THEN y_holdout END), 0)
               AS holdout_positives
    FROM l
)
SELECT n_rows, train_positives, holdout_positives,
       CASE WHEN n_rows = 0 THEN NULL
            ELSE floor((2 * 100000 * train_positives + n_rows) / (2 * n_rows)) / 1000.0 END
           AS train_base_rate_pct,
       CASE WHEN n_rows > 0 AND holdout_positives < 50
            THEN 'TOO FEW HOLDOUT EVENTS - AUC WILL NOT BE MEANINGFUL' ELSE 'OK' END
           AS power_verdict,
       n_rows > 0 AS verifiable
FROM a
