-- Attach rate of add-on and service-contract items to their core item on 2024-06-30.
WITH held AS (
    SELECT DISTINCT c.customer_id, c.item_id FROM contract c
    WHERE c.valid_from <= DATE '2024-06-30'
      AND (c.valid_to IS NULL OR c.valid_to > DATE '2024-06-30')
),
core AS (
    SELECT i.item_id AS core_item_id, i.product_key, l.to_layer
    FROM catalogue_item i CROSS JOIN (VALUES ('add_on'), ('service_contract')) l(to_layer)
    WHERE i.product_layer = 'core'
),
stats AS (
    SELECT k.core_item_id, k.to_layer,
           (SELECT count(DISTINCT h.customer_id) FROM held h WHERE h.item_id = k.core_item_id)
               AS core_holders,
           (SELECT count(DISTINCT h.customer_id) FROM held h
            WHERE h.item_id = k.core_item_id
              AND EXISTS (SELECT 1 FROM held h2 JOIN catalogue_item a ON a.item_id = h2.item_id
                          WHERE h2.customer_id = h.customer_id AND a.product_layer = k.to_layer
                            AND a.parent_item_id = k.core_item_id)) AS attached
    FROM core k
)
SELECT s.core_item_id, k.product_key, s.to_layer, s.core_holders, s.attached,
       CASE WHEN s.core_holders = 0 THEN NULL
            ELSE floor((2 * 10000 * s.attached + s.core_holders) / (2 * s.core_holders)) / 100.0
       END AS attach_rate_pct
FROM stats s JOIN core k USING (core_item_id, to_layer)
