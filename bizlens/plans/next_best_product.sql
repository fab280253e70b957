-- Highest-scoring product not owned at 2023-01-01 per customer.
WITH cand AS (
    SELECT s.entity_id AS customer_id, e.customer_segment, s.product_key, s.score
    FROM score_snapshot s JOIN register_entity e USING (entity_id)
    WHERE s.model_version = 'nbp-v3' AND s.freeze_date = DATE '2023-01-01'
),
owned AS (
    SELECT DISTINCT customer_id, product_key FROM contract
    WHERE valid_from <= DATE '2023-01-01' AND (valid_to IS NULL OR valid_to > DATE '2023-01-01')
),
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.customer_id
                                   ORDER BY c.score DESC NULLS LAST, c.product_key) AS rn
    FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM owned o
                      WHERE o.customer_id = c.customer_id AND o.product_key = c.product_key)
)
SELECT customer_id, customer_segment, product_key AS next_best_product, score
FROM ranked WHERE rn = 1
