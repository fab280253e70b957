-- Names each subscription item sold under, folded, with first and last sale.
SELECT o.item_id, lower(trim(o.product_name_at_sale, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS name_variant,
       min(o.order_date) AS first_seen, max(o.order_date) AS last_seen, count(*) AS order_count
FROM order_line o
WHERE o.item_id IN (SELECT item_id FROM catalogue_item WHERE product_class = 'subscription')
GROUP BY 1, 2
