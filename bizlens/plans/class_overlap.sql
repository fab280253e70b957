-- Shared part of two classes' value distributions, per attribute, for records from 2019-01-01.
WITH m AS (
    SELECT status_type_id, min(class_code) AS class_code FROM status_class_map
    GROUP BY 1 HAVING count(DISTINCT class_code) = 1
),
r AS (
    SELECT m.class_code, s.applied_by_role, s.account_type, s.sales_stage, s.outcome,
           CASE WHEN d.duration_days <= 30 THEN 'short_hold' WHEN d.duration_days <= 365 THEN 'reservation'
                ELSE 'long_term_assignment' END AS duration_tier
    FROM account_status s JOIN m USING (status_type_id) JOIN @status_durations@ d USING (status_id)
),
c AS (
    SELECT class_code, attribute, value, count(*) AS n FROM (
        SELECT class_code, unnest(['applied_by_role', 'account_type', 'sales_stage', 'outcome', 'duration_tier']) AS attribute,
               unnest([applied_by_role, account_type, sales_stage, outcome, duration_tier]) AS value FROM r) u
    GROUP BY ALL
),
t AS (SELECT *, n / sum(n) OVER (PARTITION BY class_code, attribute) AS share FROM c),
k AS (SELECT class_code, attribute, count(*) AS n_values FROM c GROUP BY ALL)
SELECT a.class_code AS class_a, b.class_code AS class_b, a.attribute,
       coalesce(sum(least(x.share, y.share)) FILTER (WHERE y.share IS NOT NULL), 0) AS overlap,
       count(y.class_code) = a.n_values AND a.n_values = b.n_values AS same_values
FROM k a JOIN k b ON a.attribute = b.attribute AND a.class_code < b.class_code
JOIN t x ON x.class_code = a.class_code AND x.attribute = a.attribute
LEFT JOIN t y ON y.class_code = b.class_code AND y.attribute = b.attribute AND y.value IS NOT DISTINCT FROM x.value
GROUP BY a.class_code, b.class_code, a.attribute, a.n_values, b.n_values
