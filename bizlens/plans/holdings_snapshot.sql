-- Core products held on 2024-06-30, names folded to upper case.
SELECT DISTINCT c.customer_id, upper(trim(i.product_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS product
FROM contract c JOIN catalogue_item i USING (item_id)
WHERE i.product_layer = 'core' AND c.valid_from <= DATE '2024-06-30'
  AND (c.valid_to IS NULL OR c.valid_to > DATE '2024-06-30')
