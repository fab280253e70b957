-- Phase, permitted action and offer per customer at 2024-06-30.
WITH c AS (
    SELECT customer_id,
           min(list_position(['retention', 'quiet', 'open', 'post_contract'], lifecycle_phase)) AS p,
           min(days_to_end) FILTER (WHERE days_to_end >= 0) AS d
    FROM @lifecycle_phase@ l GROUP BY 1
),
s AS (
    SELECT DISTINCT entity_id, product_key, score FROM score_snapshot
    WHERE model_version = 'nbp-v3' AND freeze_date = DATE '2023-01-01'
),
o AS (
    SELECT entity_id, product_key,
           row_number() OVER (PARTITION BY entity_id ORDER BY score DESC NULLS LAST, product_key) AS rk
    FROM s WHERE NOT EXISTS (
        SELECT 1 FROM contract k WHERE k.customer_id = s.entity_id AND k.product_key = s.product_key
          AND k.valid_from <= DATE '2024-06-30' AND (k.valid_to IS NULL OR k.valid_to > DATE '2024-06-30'))
)
SELECT c.customer_id, ['retention', 'quiet', 'open', 'post_contract'][p] AS card_phase,
       CAST(DATE '2024-06-30' + CAST(d AS INTEGER) AS DATE) AS next_end,
       CASE WHEN p = 3 THEN 'upsell_allowed' ELSE 'renewal_only' END AS permitted_action,
       CASE WHEN p = 3 THEN o.product_key END AS offered_product
FROM c LEFT JOIN o ON o.entity_id = c.customer_id AND o.rk = 1
