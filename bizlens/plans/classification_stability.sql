-- Adjusted Rand index of duration tiers between 2019-2021 and 2022 to 2024-06-30.
WITH d AS (
    SELECT status_type_id, valid_from,
           coalesce(valid_to, DATE '2024-06-30') - valid_from AS duration_days
    FROM account_status
),
a AS (
    SELECT status_type_id, quantile_cont(duration_days, 0.5) AS m FROM d
    WHERE valid_from >= DATE '2019-01-01' AND valid_from < DATE '2022-01-01' GROUP BY 1
),
b AS (
    SELECT status_type_id, quantile_cont(duration_days, 0.5) AS m FROM d
    WHERE valid_from >= DATE '2022-01-01' AND valid_from <= DATE '2024-06-30' GROUP BY 1
),
j AS (
    SELECT CASE WHEN a.m <= 30 THEN 'short_hold' WHEN a.m <= 365 THEN 'reservation'
                ELSE 'long_term_assignment' END AS ta,
           CASE WHEN b.m <= 30 THEN 'short_hold' WHEN b.m <= 365 THEN 'reservation'
                ELSE 'long_term_assignment' END AS tb
    FROM a JOIN b USING (status_type_id)
),
cells AS (SELECT ta, tb, count(*) AS nij FROM j GROUP BY 1, 2),
s AS (
    SELECT (SELECT count(*) FROM j) AS n,
           (SELECT count(*) FROM j WHERE ta = tb) AS agreeing,
           (SELECT sum(nij * (nij - 1) / 2.0) FROM cells) AS s_ij,
           (SELECT sum(c * (c - 1) / 2.0) FROM (SELECT count(*) AS c FROM j GROUP BY ta)) AS s_a,
           (SELECT sum(c * (c - 1) / 2.0) FROM (SELECT count(*) AS c FROM j GROUP BY tb)) AS s_b
)
SELECT n AS types_compared, agreeing,
       CASE WHEN n < 2 OR (s_a + s_b) / 2 = s_a * s_b / (n * (n - 1) / 2.0) THEN NULL
            ELSE (s_ij - s_a * s_b / (n * (n - 1) / 2.0))
                 / ((s_a + s_b) / 2 - s_a * s_b / (n * (n - 1) / 2.0)) END AS ari
FROM s
