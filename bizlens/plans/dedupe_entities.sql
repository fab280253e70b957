-- One entity per name key (trimmed, lower-cased), keeping the lowest id.
WITH k AS (
    SELECT entity_id, entity_name, lower(trim(entity_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS name_key
    FROM register_entity
)
SELECT min(entity_id) AS entity_id, arg_min(entity_name, entity_id) AS entity_name, name_key,
       count(*) - 1 AS duplicates_dropped
FROM k GROUP BY name_key
