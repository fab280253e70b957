-- Fixed-ladder and segment-ladder next product for owners of a core item at 2023-01-01.
WITH held AS (
    SELECT DISTINCT c.customer_id, c.product_key
    FROM contract c JOIN catalogue_item i USING (item_id)
    WHERE i.product_layer = 'core' AND c.valid_from <= DATE '2023-01-01'
      AND (c.valid_to IS NULL OR c.valid_to > DATE '2023-01-01')
),
owners AS (
    SELECT o.customer_id, e.customer_segment
    FROM (SELECT DISTINCT customer_id FROM held) o
    LEFT JOIN register_entity e ON e.entity_id = o.customer_id
),
products AS (SELECT DISTINCT product_key FROM catalogue_item WHERE product_layer = 'core'),
fixed AS (
    SELECT product_key,
           coalesce(list_position(['LEDGER-CORE-1', 'PAYROLL-CORE-1', 'PLANNER-CORE-1',
                                   'ARCHIVE-CORE-1', 'INSIGHT-CORE-1', 'CONNECT-CORE-1'],
                                  product_key), 100) AS p
    FROM products
),
seg_counts AS (
    SELECT o.customer_segment AS segment, h.product_key, count(*) AS n
    FROM held h JOIN owners o USING (customer_id) GROUP BY 1, 2
),
seg_ladder AS (
    SELECT s.segment, p.product_key, coalesce(c.n, 0) AS n
    FROM (SELECT DISTINCT customer_segment AS segment FROM owners) s
    CROSS JOIN products p
    LEFT JOIN seg_counts c ON c.segment IS NOT DISTINCT FROM s.segment
                          AND c.product_key = p.product_key
),
opts AS (
    SELECT o.customer_id, o.customer_segment, 'fixed_ladder' AS rule, f.product_key,
           f.p AS p1, 0 AS p2
    FROM owners o CROSS JOIN fixed f
    UNION ALL
    SELECT o.customer_id, o.customer_segment, 'segment_ladder', l.product_key, 0, -l.n
    FROM owners o JOIN seg_ladder l ON l.segment IS NOT DISTINCT FROM o.customer_segment
),
left_over AS (
    SELECT * FROM opts x
    WHERE NOT EXISTS (SELECT 1 FROM held h
                      WHERE h.customer_id = x.customer_id AND h.product_key = x.product_key)
)
SELECT customer_id, customer_segment, rule,
       arg_min(product_key, (p1, p2, product_key)) AS recommended_product
FROM left_over GROUP BY customer_id, customer_segment, rule
