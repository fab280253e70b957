-- Catalogue items with no confirmed sale since 2023-01-01.
WITH last AS (
    SELECT item_id, max(order_date) AS last_sold FROM order_line
    WHERE order_status = 'confirmed' GROUP BY item_id
)
SELECT i.item_id, i.product_key, i.product_name, i.retired_on, l.last_sold
FROM catalogue_item i LEFT JOIN last l USING (item_id)
WHERE l.last_sold IS NULL OR l.last_sold < DATE '2023-01-01'
