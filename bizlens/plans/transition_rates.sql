-- Renewal, win-back, lapse and additional purchase per family (grace 90 days, as of 2024-06-30).
WITH c AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id, product_key
                                     ORDER BY valid_from, contract_id) AS next_from
    FROM contract
),
e AS (
    SELECT *, CASE WHEN next_from IS NULL THEN 'lapsed'
                   WHEN next_from <= valid_to + 90 THEN 'renewed' ELSE 'won_back' END AS outcome
    FROM c WHERE valid_to IS NOT NULL AND valid_to + 90 <= DATE '2024-06-30'
),
x AS (
    SELECT e.*, outcome = 'renewed' AND EXISTS (
        SELECT 1 FROM contract o WHERE o.customer_id = e.customer_id
          AND o.product_key <> e.product_key
          AND o.valid_from >= e.valid_to - 90 AND o.valid_from <= e.valid_to + 90) AS additional
    FROM e
),
a AS (
    SELECT product_family, count(*) AS ended,
           count(*) FILTER (WHERE outcome = 'renewed') AS renewed,
           count(*) FILTER (WHERE outcome = 'won_back') AS won_back,
           count(*) FILTER (WHERE outcome = 'lapsed') AS lapsed,
           count(*) FILTER (WHERE additional) AS additional
    FROM x GROUP BY 1
)
SELECT *, floor((2 * 10000 * renewed + ended) / (2 * ended)) / 100.0 AS renewal_rate_pct,
       CASE WHEN lapsed + won_back = 0 THEN NULL
            ELSE floor((2 * 10000 * won_back + lapsed + won_back) / (2 * (lapsed + won_back))) / 100.0
       END AS win_back_rate_pct,
       CASE WHEN renewed = 0 THEN NULL
            ELSE floor((2 * 10000 * additional + renewed) / (2 * renewed)) / 100.0 END AS additional_pct
FROM a
