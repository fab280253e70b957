-- Cramer's V between every pair of status-scheme dimensions, records from 2019-01-01.
WITH s AS (
    SELECT status_id, applied_by_role, account_type, sales_stage, outcome
    FROM account_status WHERE valid_from >= DATE '2019-01-01'
),
long AS (
    SELECT status_id, dim, level
    FROM s UNPIVOT INCLUDE NULLS (level FOR dim IN (applied_by_role, account_type, sales_stage, outcome))
),
cells AS (
    SELECT a.dim AS dim_a, b.dim AS dim_b, a.level AS la, b.level AS lb, count(*) AS o
    FROM long a JOIN long b ON a.status_id = b.status_id AND a.dim < b.dim
    WHERE a.level IS NOT NULL AND b.level IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
m AS (
    SELECT *, sum(o) OVER (PARTITION BY dim_a, dim_b) AS n,
           sum(o) OVER (PARTITION BY dim_a, dim_b, la) AS ra,
           sum(o) OVER (PARTITION BY dim_a, dim_b, lb) AS cb
    FROM cells
),
p AS (
    SELECT dim_a, dim_b, any_value(n) AS n, count(DISTINCT la) AS levels_a,
           count(DISTINCT lb) AS levels_b, sum(o * o * n / (ra * cb)) - any_value(n) AS chi2
    FROM m GROUP BY 1, 2
)
SELECT dim_a, dim_b, n, levels_a, levels_b,
       CASE WHEN least(levels_a, levels_b) - 1 > 0
            THEN sqrt(greatest(chi2, 0) / n / (least(levels_a, levels_b) - 1)) END AS cramers_v
FROM p
