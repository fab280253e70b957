-- Accuracy of each rule against the first new core product bought in 2023.
WITH recs AS (SELECT * FROM @recommend_by_rule@),
held AS (
    SELECT DISTINCT c.customer_id, c.product_key
    FROM contract c JOIN catalogue_item i USING (item_id)
    WHERE i.product_layer = 'core' AND c.valid_from <= DATE '2023-01-01'
      AND (c.valid_to IS NULL OR c.valid_to > DATE '2023-01-01')
),
later AS (
    SELECT c.customer_id, c.product_key, c.valid_from
    FROM contract c JOIN catalogue_item i USING (item_id)
    WHERE i.product_layer = 'core' AND c.valid_from >= DATE '2023-01-01'
      AND c.valid_from < DATE '2024-01-01'
      AND NOT EXISTS (SELECT 1 FROM held h
                      WHERE h.customer_id = c.customer_id AND h.product_key = c.product_key)
),
first_new AS (
    SELECT customer_id, arg_min(product_key, (valid_from, product_key)) AS first_new_product
    FROM later GROUP BY customer_id
)
SELECT r.rule, count(*) AS evaluated,
       count(*) FILTER (WHERE r.recommended_product = f.first_new_product) AS hits,
       floor((2 * 10000 * count(*) FILTER (WHERE r.recommended_product = f.first_new_product)
              + count(*)) / (2 * count(*))) / 100.0 AS accuracy_pct
FROM recs r JOIN first_new f USING (customer_id)
GROUP BY r.rule
