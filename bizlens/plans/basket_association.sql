-- Association rules between pairs of current core products with at least 5 co-holders.
WITH h AS (SELECT * FROM @holdings_snapshot@),
n AS (SELECT count(DISTINCT customer_id) AS n FROM h),
item AS (SELECT product, count(DISTINCT customer_id) AS n_x FROM h GROUP BY product),
pair AS (
    SELECT a.product AS product_a, b.product AS product_b, count(DISTINCT a.customer_id) AS n_both
    FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.product < b.product
    GROUP BY 1, 2
)
SELECT 'SUPPORT' AS semantics, p.product_a, p.product_b, p.n_both,
       floor((2 * 10000 * p.n_both + n.n) / (2 * n.n)) / 100.0 AS support_pct,
       floor((2 * 10000 * p.n_both + ia.n_x) / (2 * ia.n_x)) / 100.0 AS confidence_a_to_b_pct,
       floor((2 * 10000 * p.n_both + ib.n_x) / (2 * ib.n_x)) / 100.0 AS confidence_b_to_a_pct,
       floor((200 * p.n_both * n.n + ia.n_x * ib.n_x) / (2 * ia.n_x * ib.n_x)) / 100.0 AS lift
FROM pair p CROSS JOIN n
JOIN item ia ON ia.product = p.product_a
JOIN item ib ON ib.product = p.product_b
WHERE p.n_both >= 5
