-- Contact outcomes binned by 30-day offsets within 360 days of each contract end.
WITH acts AS (SELECT DISTINCT ON (activity_id) * FROM crm_activity),
p AS (
    SELECT c.product_family, CAST(floor((a.activity_date - c.valid_to) / 30) AS INTEGER) AS offset_bin,
           a.outcome_code
    FROM contract c JOIN acts a ON a.entity_id = c.customer_id
    WHERE c.valid_to IS NOT NULL AND a.activity_date - c.valid_to >= -360
      AND a.activity_date - c.valid_to < 360
)
SELECT product_family, offset_bin, count(*) AS activities,
       count(*) FILTER (WHERE outcome_code = 'refused') AS refusals,
       floor((2 * 10000 * count(*) FILTER (WHERE outcome_code = 'refused') + count(*))
             / (2 * count(*))) / 100.0 AS refusal_rate_pct
FROM p GROUP BY 1, 2
