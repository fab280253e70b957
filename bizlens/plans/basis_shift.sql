-- Revenue whose accrual month differs from its cash month.
WITH settled AS (
    SELECT document_id, min(settlement_date) AS settlement_date FROM ledger_line
    WHERE layer = 'staging' GROUP BY 1
),
j AS (
    SELECT CAST(date_trunc('month', s.document_date) AS DATE) AS accrual_month,
           CAST(date_trunc('month', t.settlement_date) AS DATE) AS cash_month, s.net_amount
    FROM ledger_line s JOIN settled t USING (document_id)
    WHERE s.layer = 'source' AND s.document_type IN ('invoice', 'credit_note')
      AND s.net_amount IS NOT NULL
)
SELECT accrual_month, cash_month, count(*) AS documents, sum(net_amount) AS net_amount
FROM j WHERE accrual_month <> cash_month GROUP BY 1, 2
