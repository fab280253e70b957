-- Register region code against the sales branch resolved through the municipality.
WITH r AS (
    SELECT m.sales_branch_id, e.region_code
    FROM register_entity e LEFT JOIN municipality m USING (municipality_id)
)
SELECT sales_branch_id, region_code, count(*) AS entities,
       CASE WHEN sales_branch_id IS NULL THEN NULL
            ELSE coalesce(CASE region_code WHEN 'R-NORTH' THEN 10 WHEN 'R-MID' THEN 11
                                           WHEN 'R-WEST' THEN 12 WHEN 'R-EAST' THEN 13
                                           WHEN 'R-SOUTH' THEN 14 END = sales_branch_id, false)
       END AS agrees
FROM r GROUP BY sales_branch_id, region_code
