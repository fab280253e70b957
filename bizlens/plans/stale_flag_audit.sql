-- Stored CRM flag against the PLANNER customer label rebuilt from confirmed orders to 2024-06-30.
WITH buyers AS (
    SELECT DISTINCT entity_id FROM order_line
    WHERE product_family = 'PLANNER' AND order_status = 'confirmed'
      AND order_date <= DATE '2024-06-30'
),
l AS (
    SELECT e.crm_customer_flag AS stored_flag,
           CASE WHEN b.entity_id IS NULL THEN 0 ELSE 1 END AS order_label
    FROM register_entity e LEFT JOIN buyers b USING (entity_id)
)
SELECT stored_flag, order_label, count(*) AS n_entities,
       CASE WHEN stored_flag IS NULL THEN NULL ELSE stored_flag = order_label END AS agrees
FROM l GROUP BY stored_flag, order_label
