-- Customers by orders against customers by invoices from 2023-01-01, with the reason for each difference.
WITH o AS (SELECT DISTINCT entity_id FROM order_line WHERE order_status = 'confirmed' AND order_date >= DATE '2023-01-01'),
i AS (
    SELECT entity_id, order_id FROM ledger_line
    WHERE layer = 'source' AND document_type = 'invoice' AND document_date >= DATE '2023-01-01'
),
k AS (SELECT order_id, bool_or(order_status = 'confirmed') IS TRUE AS confirmed FROM order_line GROUP BY 1),
f AS (SELECT i.entity_id, count(k.order_id) AS found, count(*) FILTER (WHERE k.confirmed) AS confirmed
      FROM i LEFT JOIN k USING (order_id) GROUP BY 1)
SELECT CASE WHEN f.entity_id IS NULL THEN 'not_invoiced' WHEN o.entity_id IS NOT NULL THEN 'agreed'
            WHEN found = 0 THEN 'invoice_without_order' WHEN confirmed = 0 THEN 'order_not_confirmed'
            ELSE 'other_order' END AS reason, count(*) AS entities
FROM o FULL JOIN f ON o.entity_id = f.entity_id GROUP BY 1
