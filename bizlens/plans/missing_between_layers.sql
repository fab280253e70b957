-- Rows of a layer whose document is missing from the next layer down, from 2023-01-01.
SELECT 'missing_in_staging' AS issue, s.document_id, s.document_date, s.net_amount
FROM ledger_line s
WHERE s.layer = 'source' AND s.document_date >= DATE '2023-01-01'
  AND NOT EXISTS (SELECT 1 FROM ledger_line t WHERE t.layer = 'staging'
                  AND t.document_id = s.document_id)
UNION ALL
SELECT 'missing_in_mart', s.document_id, s.settlement_date, s.net_amount
FROM ledger_line s
WHERE s.layer = 'staging' AND s.settlement_date >= DATE '2023-01-01'
  AND NOT EXISTS (SELECT 1 FROM ledger_line t WHERE t.layer = 'mart'
                  AND t.document_id = s.document_id)
