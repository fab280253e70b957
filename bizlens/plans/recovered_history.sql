-- Lines found by current name against lines found by stable item id.
SELECT i.item_id, i.product_name AS current_name,
       (SELECT count(*) FROM order_line o WHERE o.product_name_at_sale = i.product_name)
           AS lines_by_name,
       (SELECT count(*) FROM order_line o WHERE o.item_id = i.item_id) AS lines_by_item,
       (SELECT count(*) FROM order_line o WHERE o.item_id = i.item_id
          AND o.product_family IS DISTINCT FROM i.product_family) AS lines_other_family,
       (SELECT count(*) FROM order_line o WHERE o.item_id = i.item_id)
         - (SELECT count(*) FROM order_line o WHERE o.product_name_at_sale = i.product_name)
           AS recovered
FROM catalogue_item i
