-- Duration of each status record from 2019-01-01; open records run to 2024-06-30.
SELECT status_id, status_type_id, status_type_name, applied_by_role, valid_from,
       coalesce(valid_to, DATE '2024-06-30') AS effective_to,
       CAST(coalesce(valid_to, DATE '2024-06-30') - valid_from AS INTEGER) AS duration_days
FROM account_status WHERE valid_from >= DATE '2019-01-01'
