-- All layer rows of the smallest document repeated in staging.
WITH pick AS (
    SELECT min(document_id) AS document_id FROM (
        SELECT document_id FROM ledger_line WHERE layer = 'staging'
        GROUP BY document_id HAVING count(*) > 1)
)
SELECT layer, document_id,
       CASE layer WHEN 'source' THEN document_date WHEN 'staging' THEN settlement_date
                  WHEN 'mart' THEN reporting_date END AS dt,
       CASE WHEN layer = 'mart' THEN reported_amount ELSE net_amount END AS amt
FROM ledger_line WHERE document_id = (SELECT document_id FROM pick)
