-- Activity from 2024-01-01 skipped because its account is missing, per account.
WITH c AS (
    SELECT DISTINCT ON (activity_id) activity_id, entity_id FROM crm_activity
    WHERE activity_ts >= TIMESTAMP '2024-01-01 00:00:00'
)
SELECT entity_id AS account_id, count(*) AS skipped_rows
FROM c
WHERE entity_id IS NULL OR NOT EXISTS (SELECT 1 FROM register_entity e WHERE e.entity_id = c.entity_id)
GROUP BY 1
