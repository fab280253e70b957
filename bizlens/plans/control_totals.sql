-- Monthly source invoices and credit notes against the mart, both ways, from 2023-01-01.
WITH l AS (
    SELECT CAST(date_trunc('month', document_date) AS DATE) AS period, count(*) AS left_rows,
           sum(net_amount) AS left_amount
    FROM ledger_line
    WHERE layer = 'source' AND document_type IN ('invoice', 'credit_note')
      AND document_date >= DATE '2023-01-01'
    GROUP BY 1
),
r AS (
    SELECT CAST(date_trunc('month', reporting_date) AS DATE) AS period, count(*) AS right_rows,
           sum(reported_amount) AS right_amount
    FROM ledger_line
    WHERE layer = 'mart' AND document_type IN ('invoice', 'credit_note')
      AND reporting_date >= DATE '2023-01-01'
    GROUP BY 1
)
SELECT period, left_rows, left_amount, right_rows, right_amount,
       CASE WHEN left_rows IS NULL OR right_rows IS NULL THEN NULL
            ELSE right_amount - left_amount END AS difference,
       CASE WHEN right_rows IS NULL THEN 'MISSING_RIGHT'
            WHEN left_rows IS NULL THEN 'MISSING_LEFT'
            WHEN left_amount = 0 THEN 'INVESTIGATE'
            WHEN abs(left_amount - right_amount) > 0.02 * abs(left_amount) THEN 'INVESTIGATE'
            ELSE 'OK' END AS verdict
FROM l FULL OUTER JOIN r USING (period)
