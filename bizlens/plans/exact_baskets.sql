-- Customers per exact basket of current core products.
WITH h AS (SELECT * FROM @holdings_snapshot@),
b AS (
    SELECT customer_id, count(*) AS basket_size,
           string_agg(product, ' + ' ORDER BY product) AS exact_basket
    FROM h GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM b)
SELECT 'EXACT_BASKET' AS semantics, basket_size, exact_basket, count(*) AS n_customers,
       floor((2 * 10000 * count(*) + any_value(n.n)) / (2 * any_value(n.n))) / 100.0
           AS pct_of_customers
FROM b CROSS JOIN n GROUP BY basket_size, exact_basket
