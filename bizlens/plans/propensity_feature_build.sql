-- Point-in-time feature snapshot at freeze 2023-01-01 for family PLANNER.
WITH reg AS (
    SELECT e.*, m.sales_branch_id AS territory_id
    FROM register_entity e
    JOIN municipality m ON m.municipality_id = e.municipality_id
    WHERE e.status_code = 'active' AND e.registered_on <= DATE '2023-01-01'
      AND e.exclusion_code IS NULL AND m.sales_branch_id IS NOT NULL
),
acts AS (
    SELECT DISTINCT ON (activity_id) activity_id, entity_id, activity_date, outcome_code,
           owning_user_id
    FROM crm_activity
    WHERE activity_date < DATE '2023-01-01'
),
hist AS (
    SELECT entity_id, min(activity_date) AS first_contact_date, count(*) AS contact_count,
           max(CASE WHEN outcome_code = 'refused' THEN 1 ELSE 0 END) AS ever_refused,
           count(DISTINCT owning_user_id) AS distinct_owners
    FROM acts WHERE entity_id IS NOT NULL
    GROUP BY entity_id
),
ords AS (
    SELECT entity_id,
           count(DISTINCT CASE WHEN product_family <> 'PLANNER' THEN product_family END)
               AS other_products_owned,
           max(CASE WHEN product_family = 'PLANNER' THEN 1 ELSE 0 END) AS is_converted
    FROM order_line
    WHERE order_status = 'confirmed' AND order_date < DATE '2023-01-01'
    GROUP BY entity_id
)
SELECT r.entity_id, DATE '2023-01-01' AS freeze_date, r.legal_form_code,
       substr(r.industry_code, 1, 2) AS industry_group, r.employee_band,
       CAST(2023 - r.founded_year AS INTEGER) AS entity_age_years,
       CASE WHEN r.legal_form_code IN ('MUNI', 'EDU', 'STATE', 'HEALTH') THEN 1 ELSE 0 END
           AS is_public_sector,
       CASE WHEN r.legal_form_code = 'MUNI' THEN 1 ELSE 0 END AS is_municipal,
       CASE WHEN r.legal_form_code = 'EDU' THEN 1 ELSE 0 END AS is_education,
       r.territory_id,
       coalesce(h.contact_count, 0) AS contact_count,
       coalesce(h.ever_refused, 0) AS ever_refused,
       coalesce(h.distinct_owners, 0) AS distinct_owners,
       CASE WHEN coalesce(h.contact_count, 0) = 0 THEN 1 ELSE 0 END AS never_contacted,
       CAST(DATE '2023-01-01' - h.first_contact_date AS INTEGER) AS days_since_first_contact,
       coalesce(o.other_products_owned, 0) AS other_products_owned,
       coalesce(o.is_converted, 0) AS is_converted
FROM reg r
LEFT JOIN hist h ON h.entity_id = r.entity_id
LEFT JOIN ords o ON o.entity_id = r.entity_id
