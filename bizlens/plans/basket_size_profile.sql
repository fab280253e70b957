-- Customers per basket size, share and cumulative share.
WITH b AS (SELECT customer_id, count(*) AS basket_size FROM @holdings_snapshot@ GROUP BY 1),
s AS (SELECT basket_size, count(*) AS n_customers FROM b GROUP BY 1),
c AS (
    SELECT basket_size, n_customers,
           sum(n_customers) OVER (ORDER BY basket_size) AS cum,
           sum(n_customers) OVER () AS total
    FROM s
)
SELECT basket_size, n_customers,
       floor((2 * 10000 * n_customers + total) / (2 * total)) / 100.0 AS pct_of_customers,
       floor((2 * 10000 * cum + total) / (2 * total)) / 100.0 AS cumulative_pct
FROM c
