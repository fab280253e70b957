-- First confirmed PLANNER contract per customer with firmographics.
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY contract_date ASC NULLS LAST, contract_id) AS rn
    FROM contract WHERE product_family = 'PLANNER' AND contract_status = 'confirmed'
)
SELECT c.customer_id, c.contract_id, c.contract_date, c.contract_value, e.employee_band,
       e.legal_form_code
FROM c JOIN register_entity e ON e.entity_id = c.customer_id
WHERE c.rn = 1
