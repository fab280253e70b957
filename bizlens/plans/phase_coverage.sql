-- Active contracts per lifecycle bucket, open-ended ones apart.
SELECT bucket, count(*) AS contracts FROM (
    SELECT lifecycle_phase AS bucket FROM @lifecycle_phase@
    UNION ALL
    SELECT 'open_ended' FROM contract WHERE contract_status = 'active' AND valid_to IS NULL
) GROUP BY 1
