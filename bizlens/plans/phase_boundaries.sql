-- The two largest breaks of the monthly refusal rate before contract end, per family and for all.
WITH p AS (
    SELECT product_family, offset_bin, activities, refusals FROM @relative_clock_profile@ q
    WHERE offset_bin BETWEEN -12 AND -1
),
b AS (
    SELECT * FROM p
    UNION ALL SELECT 'ALL', offset_bin, sum(activities), sum(refusals) FROM p GROUP BY offset_bin
),
r AS (
    SELECT product_family, offset_bin,
           CAST(floor((2 * 10000 * refusals + activities)::DOUBLE / (2 * activities)) AS BIGINT) AS rate FROM b
),
s AS (
    SELECT x.product_family, x.offset_bin, y.rate AS before, x.rate AS after,
           row_number() OVER (PARTITION BY x.product_family ORDER BY abs(x.rate - y.rate) DESC, x.offset_bin DESC) AS rk
    FROM r x JOIN r y ON y.product_family = x.product_family AND y.offset_bin = x.offset_bin - 1
)
SELECT product_family,
       CASE WHEN offset_bin = max(offset_bin) OVER (PARTITION BY product_family) THEN 'retention_start'
            ELSE 'quiet_start' END AS boundary,
       CAST(-offset_bin AS INTEGER) AS months_before_end, before / 100.0 AS rate_before, after / 100.0 AS rate_after
FROM s WHERE rk <= 2
