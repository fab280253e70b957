-- Renames: a name whose first sale follows the last sale of every earlier name of the item.
WITH h AS (
    SELECT o.item_id, lower(trim(o.product_name_at_sale, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS name_variant,
           min(o.order_date) AS first_seen, max(o.order_date) AS last_seen
    FROM order_line o WHERE o.item_id IN (SELECT item_id FROM catalogue_item)
    GROUP BY 1, 2
),
pairs AS (
    SELECT n.item_id, n.name_variant AS new_name, n.first_seen AS new_first_seen,
           p.name_variant AS old_name, p.last_seen AS old_last_seen,
           row_number() OVER (PARTITION BY n.item_id, n.name_variant
                              ORDER BY p.last_seen DESC, p.name_variant) AS rn,
           max(p.last_seen) OVER (PARTITION BY n.item_id, n.name_variant) AS max_prev
    FROM h n JOIN h p ON p.item_id = n.item_id
     AND (p.first_seen < n.first_seen
          OR (p.first_seen = n.first_seen AND p.name_variant < n.name_variant))
)
SELECT item_id, old_name, new_name, old_last_seen, new_first_seen
FROM pairs WHERE rn = 1 AND new_first_seen > max_prev
