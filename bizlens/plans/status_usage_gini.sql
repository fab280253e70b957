-- Gini of records per status type over the 74 codebook ids, unused types included.
WITH x AS (
    SELECT t.id AS status_type_id, count(a.status_id) AS x
    FROM range(74) t(id)
    LEFT JOIN account_status a ON a.status_type_id = t.id AND a.valid_from >= DATE '2019-01-01'
    GROUP BY 1
),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS i FROM x)
SELECT count(*) AS types, count(*) FILTER (WHERE x > 0) AS used_types, sum(x) AS records,
       CASE WHEN sum(x) = 0 THEN NULL
            ELSE 2.0 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1.0) / count(*) END AS gini
FROM r
