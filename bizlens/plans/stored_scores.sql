-- One stored planner-v7 score per entity for PLANNER-CORE-1 at 2023-01-01.
SELECT DISTINCT ON (entity_id) entity_id, score FROM score_snapshot
WHERE model_version = 'planner-v7' AND product_key = 'PLANNER-CORE-1'
  AND freeze_date = DATE '2023-01-01'
